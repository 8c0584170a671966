"""Test phrase and proximity search against a brute-force scan of every document."""

import random
import re

import pytest

from tests.llm.support import documents, sorted_tuples, random_text
from tests.support import get_physical_plan
from tickerloom.llm.decontamination import contamination_report
from tickerloom.llm.positional_index import PositionalIndex
from tickerloom.session import create_local_df


def tokenize_words(text):
    lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)


def reference_report(text, items):
    words = tokenize_words(text)
    matched_positions = set()
    matched_item_ids = set()
    for item_id, item in items:
        terms = tokenize_words(item)
        for ngram in (
            terms[i : i + 10] for i in range(max(len(terms) - 9, 1)) if terms
        ):
            for start in (
                s for s in range(len(words)) if words[s : s + len(ngram)] == ngram
            ):
                matched_positions.update(range(start, start + len(ngram)))
                matched_item_ids.add(item_id)
    return len(words), len(matched_positions), sorted(matched_item_ids - {None})


@pytest.mark.usefixtures("either_scale")
def test_contamination_report_matches_brute_force_scan(spark):
    long_item = random_text(1, 25)
    rng = random.Random(0)
    items = [
        (1, long_item),
        (2, long_item),
        (10, "Élan, VITAL"),
        (3, "solo"),
        (4, "w0 " * 12),
    ]
    items += [
        (5, None),
        (6, "?!"),
        (None, "no id here"),
        (7, random_text(2, 11, 2)),
        (7, "second text"),
    ]
    excerpts = (
        long_item.split()[rng.randrange(12) :][: rng.randint(8, 14)] for _ in range(20)
    )
    texts = [
        *(
            f"{random_text(n, 30)} {', '.join(words).upper()}. end"
            for n, words in enumerate(excerpts, 50)
        ),
        *(random_text(seed, 400, 2) for seed in range(6)),
        *[
            None,
            "",
            "...",
            "Élan vital",
            "élan vital",
            "a solo_b solos",
            "w0 " * 500,
            "No id here",
        ],
        *[f"{random_text(9, 6000)} {long_item} second\ntext", "w0 " * 9],
    ]
    rows = [*enumerate(texts), (0, texts[0]), (None, "solo"), (None, "duet")]
    benchmark_df = create_local_df(spark, items, "item_id long, text string")
    report_df = contamination_report(documents(spark, rows), benchmark_df)
    assert not re.search("Python|Arrow|Pandas", get_physical_plan(report_df))
    expected = [(doc_id, *reference_report(text, items)) for doc_id, text in rows]
    assert sorted_tuples(report_df.drop("near_item_ids").collect()) == sorted_tuples(
        expected
    )


def test_persisted_index_matches_phrases_within_slop(spark, tmp_path):
    texts = [
        "so a b rare c d",
        "a b rare x c d",
        "b a rare c d",
        "a b rare x y c d",
        "a b c d",
        "a b rare c",
    ]
    PositionalIndex.build(
        documents(spark, enumerate([*texts, "a b c d " * 5])), f"{tmp_path}/index"
    )
    index = PositionalIndex.open(spark, f"{tmp_path}/index")
    phrases = [(1, "a b rare c d".split()), (2, ["absent", "a"])]
    matches_df = index.search(
        create_local_df(spark, phrases, "phrase_id long, terms array<string>"), slop=1
    )
    assert sorted(matches_df.collect()) == [
        (1, 0, 1, 5, True),
        (1, 1, 0, 5, False),
        (1, 2, 0, 5, False),
    ]
