"""Detect and redact PII using regex matching, validation and context-based scoring.

All logic uses column expressions, so it needs no shuffle or Python UDFs and supports streaming.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    array_prepend,
    col,
    concat,
    conv,
    element_at,
    explode,
    floor,
    forall,
    get,
    greatest,
    least,
    left,
    length,
    lit,
    regexp_extract_all,
    regexp_replace,
    replace,
    reverse,
    right,
    sequence,
    size,
    sort_array,
    split,
    struct,
    substr,
    transform,
    upper,
    when,
)

from tickerloom.llm.corpus import text_or_empty

_SPANS_TYPE = (
    "array<struct<start: int, rank: int, end: int, kind: string, score: double>>"
)
_CONTEXT_CHARS = 40
_CONTEXT_WEIGHT = 0.3
# Context words that suggest a matched number is a false positive.
_NEGATIVE_CONTEXT_WORDS = (
    "build",
    "invoice",
    "isbn",
    "order",
    "release",
    "serial",
    "sku",
    "version",
)
# Appending to an array copies it, so the spans of a long text are accumulated in batches.
_BATCH_SIZE = 512
# Spark finds a character by scanning from the string's start, so long texts are split into blocks.
_BLOCK_CHARS = 256


@dataclass(frozen=True)
class Recognizer:
    """Detection rules for one PII entity type.

    In texts that match the ``trigger`` prefilter, ``pattern`` finds leftmost, non-overlapping
    matches and ``confirm`` validates each one. A valid span starts at the base ``score``, which is
    raised by a nearby ``context`` word and lowered by a nearby negative context word. If ``always``
    is set, spans are reported regardless of their score.
    """

    kind: str
    trigger: str
    pattern: str
    confirm: Callable[[Column], Column]
    score: float
    context: tuple[str, ...]
    always: bool = False


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once, however often ``body`` uses it."""
    return transform(array(value), lambda bound: body(bound))[0]


def _extract_digits(match: Column) -> Column:
    return regexp_replace(match, "[^0-9]", "")


def passes_luhn(digits: Column) -> Column:
    """Check whether a digit string ends in a valid Luhn check digit."""

    def weight_digit(char: Column, index: Column) -> Column:
        digit = F.ascii(char) - ord("0")
        doubled = when(digit > 4, 2 * digit - 9).otherwise(2 * digit)
        return when(index % 2 == 1, doubled).otherwise(digit)

    weighted_digits = transform(split(reverse(digits), ""), weight_digit)
    return aggregate(weighted_digits, lit(0), lambda acc, x: acc + x) % 10 == 0


def passes_mod97(iban: Column) -> Column:
    """Check whether an IBAN without spaces has valid ISO 7064 check digits."""

    def update_remainder(remainder: Column, char: Column) -> Column:
        value = conv(char, 36, 10).cast("int")
        return (remainder * when(value > 9, 100).otherwise(10) + value) % 97

    rotated = concat(substr(iban, lit(5)), left(iban, lit(4)))
    return aggregate(split(rotated, ""), lit(0), update_remainder) == 1


def _is_card(match: Column) -> Column:
    return _let(
        _extract_digits(match), lambda d: length(d).between(14, 19) & passes_luhn(d)
    )


def _is_ip(match: Column) -> Column:
    return forall(
        split(match, r"\."), lambda p: p.rlike(r"^0*(25[0-5]|2[0-4]\d|1?\d?\d)$")
    )


def _is_phone(match: Column) -> Column:
    return length(_extract_digits(match)).between(10, 15)


def _is_iban(match: Column) -> Column:
    iban = replace(match, lit(" "))
    return length(iban).between(15, 34) & passes_mod97(iban)


def _is_ssn(match: Column) -> Column:
    return ~match.rlike(r"^(000|666|9)|-00-|-0000$")


def _accept_all(_: Column) -> Column:
    return lit(True)


# The lookbehinds and possessive quantifiers do not change the matches. They keep matching linear
# and avoid stack overflows on texts with very long runs of letters or digits.
RECOGNIZERS = (
    Recognizer(
        kind="email",
        trigger="@",
        pattern=r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++"
        r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        confirm=_accept_all,
        score=0.7,
        context=("contact", "correo", "courriel", "email", "mail", "write"),
        always=True,
    ),
    Recognizer(
        kind="ip",
        trigger=r"\d",
        pattern=r"(?<!\d)\d++\.\d++\.\d++\.\d++",
        confirm=_is_ip,
        score=0.6,
        context=("address", "client", "host", "ip", "login", "server"),
        always=True,
    ),
    Recognizer(
        kind="card",
        trigger=r"\d",
        pattern=r"\d(?:[ -]?\d){13,}+",
        confirm=_is_card,
        score=0.7,
        context=(
            "amex",
            "card",
            "carte",
            "credit",
            "karte",
            "mastercard",
            "tarjeta",
            "visa",
        ),
        always=True,
    ),
    Recognizer(
        kind="phone",
        trigger=r"\d",
        pattern=r"\+\d[ ().0-9-]+\d",
        confirm=_is_phone,
        score=0.6,
        context=("call", "fax", "mobile", "phone", "tel", "telefon"),
        always=True,
    ),
    Recognizer(
        kind="iban",
        trigger=r"\d",
        pattern=r"\b[A-Z]{2}\d{2}(?:[A-Z0-9]{11,30}|(?: [A-Z0-9]{4}){2,7}(?: [A-Z0-9]{1,3})?)\b",
        confirm=_is_iban,
        score=0.8,
        context=("account", "bank", "compte", "cuenta", "iban", "konto", "transfer"),
    ),
    Recognizer(
        kind="ssn",
        trigger=r"\d",
        pattern=r"(?<![\w-])\d{3}-\d{2}-\d{4}(?![\w-])",
        confirm=_is_ssn,
        score=0.5,
        context=("security", "social", "ssn", "taxpayer"),
    ),
    Recognizer(
        kind="local_phone",
        trigger=r"\d",
        pattern=r"(?<![\w+.-])(?<!\d )(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4}(?![\w-])",
        confirm=_accept_all,
        score=0.3,
        context=("call", "fax", "mobile", "phone", "tel", "telefon"),
    ),
)


def find_personal_data(
    docs: DataFrame,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
    min_score: float = 0.5,
) -> DataFrame:
    """Return ``doc_id``, PII ``spans`` and ``redacted`` text for each input row.

    A null text has no spans and is redacted to an empty string. See :func:`detect_pii_spans`.
    """
    texts = docs.select("doc_id", text_or_empty().alias("text"))
    spans = detect_pii_spans(col("text"), recognizers, min_score)
    # A generator is evaluated once per row, while Catalyst may inline a plain column many times.
    pii_df = texts.select("*", explode(array(spans)).alias("spans"))
    return pii_df.select(
        "doc_id", "spans", redact(col("text"), col("spans")).alias("redacted")
    )


def detect_pii_spans(
    text: Column,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
    min_score: float = 0.5,
) -> Column:
    """Return an array of ``(kind, start, end, score)``, sorted by start, then recognizer order.

    Offsets are zero-based code point indices with an exclusive end. Spans of different kinds may
    overlap. The context window is 40 characters per side and stops at adjacent matches of the same
    pattern.
    """
    spans_by_trigger: dict[str, list[Column]] = {}
    for rank, recognizer in enumerate(recognizers):
        spans = _confirmed_spans(text, recognizer, rank)
        if not recognizer.always:
            spans = F.filter(spans, lambda span: span["score"] >= min_score)
        spans_by_trigger.setdefault(recognizer.trigger, []).append(spans)
    triggered_spans = [
        when(text.rlike(trigger), concat(*spans)).otherwise(_empty_spans())
        for trigger, spans in spans_by_trigger.items()
    ]
    return transform(
        sort_array(concat(*triggered_spans)),
        lambda span: struct(
            *(span[n].alias(n) for n in ("kind", "start", "end", "score"))
        ),
    )


def redact(text: Column, spans: Column) -> Column:
    """Replace each span with a tag such as ``[EMAIL]``. Overlapping spans use the first one's tag.

    ``spans`` must be sorted by start offset. The text is split into blocks and each substring reads
    only the blocks it covers, so cost grows with text length plus span count, not their product.
    """

    def replace_spans(blocks: Column, ends: Column) -> Column:
        # A span overlaps no earlier span if all of them end at or before its start.
        def redact_span(span: Column, index: Column) -> Column:
            prefix = _substring_from_blocks(blocks, ends[index], span["start"])
            tag = concat(lit("["), upper(span["kind"]), lit("]"))
            return when(span["start"] >= ends[index], concat(prefix, tag))

        suffix = substr(text, element_at(ends, -1) + 1)
        return concat(array_join(transform(spans, redact_span), ""), suffix)

    blocks = regexp_extract_all(text, lit(f"(?s).{{1,{_BLOCK_CHARS}}}"), 0)
    ends = array_prepend(sort_array(spans["end"]), 0)
    redacted = _let(blocks, lambda b: _let(ends, lambda e: replace_spans(b, e)))
    return when(size(spans) > 0, redacted).otherwise(text)


def _substring_from_blocks(blocks: Column, start: Column, end: Column) -> Column:
    """Return the substring ``[start, end)`` of a text stored as fixed-size blocks."""
    first, last = (floor(offset / _BLOCK_CHARS).cast("int") for offset in (start, end))
    covered_blocks = transform(sequence(first, last), lambda index: get(blocks, index))
    return substr(array_join(covered_blocks, ""), start % _BLOCK_CHARS + 1, end - start)


def _empty_spans() -> Column:
    return array().cast(_SPANS_TYPE)


def _confirmed_spans(text: Column, recognizer: Recognizer, rank: int) -> Column:
    def build_spans(matches: Column) -> Column:
        gaps = split(text, recognizer.pattern)
        spans = _let(gaps, lambda g: _matches_to_spans(matches, g, recognizer, rank))
        return when(size(matches) > 0, spans).otherwise(_empty_spans())

    return _let(regexp_extract_all(text, lit(recognizer.pattern), 0), build_spans)


def _matches_to_spans(
    matches: Column, gaps: Column, recognizer: Recognizer, rank: int
) -> Column:
    """Convert regex matches to validated, scored spans.

    Spark does not return match offsets, so they are accumulated from gap and match lengths.
    """

    def make_state(offset: Column, spans: Column) -> Column:
        return struct(offset.alias("at"), spans.alias("spans"))

    def process_match(acc: Column, index: Column) -> Column:
        start = acc["at"] + length(gaps[index])
        end = start + length(matches[index])
        score = _score_context(recognizer, gaps[index], gaps[index + 1])
        span = array(struct(start, lit(rank), end, lit(recognizer.kind), score))
        updated_spans = concat(acc["spans"], span.cast(_SPANS_TYPE))
        is_valid = recognizer.confirm(matches[index])
        return make_state(end, when(is_valid, updated_spans).otherwise(acc["spans"]))

    def process_batch(acc: Column, batch_start: Column) -> Column:
        indices = sequence(
            batch_start, least(batch_start + _BATCH_SIZE, size(matches)) - 1
        )
        batch_state = aggregate(
            indices, make_state(acc["at"], _empty_spans()), process_match
        )
        return _let(
            batch_state, lambda s: make_state(s["at"], concat(acc["spans"], s["spans"]))
        )

    batch_starts = sequence(lit(0), size(matches) - 1, lit(_BATCH_SIZE))
    return aggregate(batch_starts, make_state(lit(0), _empty_spans()), process_batch)[
        "spans"
    ]


def _score_context(recognizer: Recognizer, before: Column, after: Column) -> Column:
    window_size = lit(_CONTEXT_CHARS)
    context = concat(right(before, window_size), lit(" "), left(after, window_size))

    def contains_any(words: Sequence[str]) -> Column:
        return (
            context.rlike(rf"(?i)\b({'|'.join(words)})\b").cast("int")
            if words
            else lit(0)
        )

    evidence = contains_any(recognizer.context) - contains_any(_NEGATIVE_CONTEXT_WORDS)
    score = F.round(recognizer.score + _CONTEXT_WEIGHT * evidence, 2)
    return greatest(least(score, lit(1.0)), lit(0.0))
