"""Small source tables for the tests. All companies, prices and user input are synthetic."""

import math
import random
from datetime import date, datetime, timedelta

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from tickerloom.schemas import FEATURES, REPORT_MEASURES, TABLE_SCHEMAS

START = datetime(2018, 10, 1)
# This local time does not exist in the test session's time zone because of DST.
DST_GAP_TIMESTAMP = datetime(2019, 3, 10, 2, 30)
SYMBOLS = ["AAA", "aaa", "BBB.B", " CCC", "DDD", "EEE", "FFF", "GGG", "RISER", "ONCE"]
MISSING_VALUES = [None, math.nan, math.inf, -math.inf]


def arrow_table(name, rows):
    """Build an Arrow table from tuples using the source table's declared schema."""
    schema = to_arrow_schema(TABLE_SCHEMAS[name])
    return pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)


def write_table(folder, name, rows):
    table = arrow_table(name, rows)
    if name == "fundamentals":
        table = table.append_column("goodwill", table["eps"])
        table = table.append_column("inventory", pa.nulls(len(table), pa.float64()))
    pq.write_table(table, f"{folder}/{name}.parquet")


def write_market(folder, **overrides):
    """Write all source tables; keyword arguments override the rows of individual tables."""
    for name, rows in (generate_market_data() | overrides).items():
        write_table(folder, name, rows)


def generate_market_data(seed=7):
    rng = random.Random(seed)
    prices = _generate_prices(rng)
    return {
        "prices": prices,
        "price_updates": _generate_updates(rng, prices),
        "fundamentals": _generate_fundamentals(rng),
        "esg_ratings": _generate_ratings(rng),
        "ticker_requests": _generate_requests(rng),
        "feature_forms": _forms(rng),
        "linear_models": [
            (i, *(rng.gauss(0, 0.01 * i) for _ in range(6))) for i in (3, 1, 2)
        ],
        "csv_lines": [],
    }


def _inject_missing(rng, value, missing_rate=0.04):
    return rng.choice(MISSING_VALUES) if rng.random() < missing_rate else value


def _generate_bar(rng, close):
    values = (
        close * 1.01,
        close,
        close * 0.98,
        close * 1.02,
        float(rng.randrange(1000, 9000)),
    )
    return tuple(_inject_missing(rng, round(value, 2)) for value in values)


def _generate_random_walk(rng, symbol, timestamps):
    close, bars = rng.uniform(20, 90), []
    for index, timestamp in enumerate(timestamps):
        vol_regime = index // 40 % 2
        ret = (
            abs(rng.gauss(0, 0.01))
            if symbol == "RISER"
            else rng.gauss(0, (0.02, 0.0004)[vol_regime])
        )
        close *= 1 + ret
        bars.append(
            (
                symbol,
                timestamp,
                *_generate_bar(rng, close * rng.choices([1, 0, 10], [98, 1, 1])[0]),
            )
        )
    return bars


def _generate_prices(rng):
    """Generate skewed prices: a third of the rows belong to HOT, and many of those share a timestamp."""
    weekly_times = [START + timedelta(days=7 * week) for week in range(110)]
    hot_key_times = [
        START + timedelta(hours=50 * step, microseconds=step) for step in range(380)
    ]
    bars = _generate_random_walk(
        rng, "HOT", sorted(hot_key_times + [DST_GAP_TIMESTAMP] * 120)
    )
    for symbol in SYMBOLS:
        bars += _generate_random_walk(
            rng, symbol, weekly_times[:1] if symbol == "ONCE" else weekly_times
        )
    bars += rng.sample(bars, 20)
    bars += [(None, *bar[1:]) for bar in rng.sample(bars, 8)]
    bars += [(bar[0], None, *bar[2:]) for bar in rng.sample(bars, 8)]
    rng.shuffle(bars)
    return [(3 * index - 50, *bar) for index, bar in enumerate(bars)]


def _generate_updates(rng, prices):
    keys = [bar[1:3] for bar in rng.sample(prices, 40)]
    keys += [
        (rng.choice(SYMBOLS), START + timedelta(days=rng.randrange(700)))
        for _ in range(20)
    ]
    for symbol in ("HOT", "AAA", "NEW"):
        keys += [
            (symbol, datetime(2021, 1, 4) + timedelta(hours=hour)) for hour in range(30)
        ]
    keys += rng.sample(keys, 25) + [(None, START), ("AAA", None)]
    rng.shuffle(keys)
    arrival_times = [datetime(2021, 1, day, 23, 59) for day in (4, 5, 6)]
    rows = [
        (
            index,
            rng.choice(arrival_times),
            *key,
            *_generate_bar(rng, rng.uniform(20, 90)),
        )
        for index, key in enumerate(keys)
    ]
    return _inject_duplicates(rng, rows)


def _generate_fundamentals(rng):
    periods = [
        date(2018, 10, 1),
        date(2018, 12, 31),
        date(2019, 12, 31),
        date(2020, 6, 30),
        None,
    ]
    symbols = [
        "HOT",
        "AAA",
        "aaa",
        "BBB.B\t",
        "CCC",
        "\xa0DDD",
        "EEE",
        "RISER",
        "ONCE",
        "X",
        None,
    ]
    keys = [(symbol, period) for symbol in symbols for period in rng.sample(periods, 2)]
    keys += [("HOT", periods[0]), ("HOT", periods[0])]
    return [
        (
            index,
            *key,
            *(_inject_missing(rng, rng.gauss(1e6, 4e5)) for _ in REPORT_MEASURES[:-2]),
            5.0,
            None,
        )
        for index, key in enumerate(keys)
    ]


def _generate_ratings(rng):
    symbols = [
        "HOT",
        "AAA",
        "AAA",
        "aaa",
        "BBB-B",
        "DDD ",
        "EEE",
        "FFF",
        "RISER",
        "ONCE",
        "",
        None,
    ]
    sectors = ["Fuels", " fuels", 'Say "when",\r\nplease', "", None]
    return [
        (
            i,
            symbol,
            sectors[i % 5],
            None,
            *(_inject_missing(rng, rng.uniform(1, 30)) for _ in range(5)),
        )
        for i, symbol in enumerate(symbols)
    ]


def _generate_requests(rng):
    raw_tickers = [
        "HOT",
        " hot\u3000",
        "Hot\r\n",
        "aaa",
        "CCC",
        "bbb.b",
        "nan",
        "NOPE",
        "",
        "\xa0",
        None,
    ]
    timestamps = [
        DST_GAP_TIMESTAMP,
        START,
        START - timedelta(seconds=1),
        datetime(2021, 1, 5),
    ]
    return _inject_duplicates(
        rng, [(i, rng.choice(timestamps), rng.choice(raw_tickers)) for i in range(400)]
    )


def _forms(rng):
    valid_inputs = [" 1.5\t", ".5", "5.", "+1E3", "-2e-2", "7\xa0"]
    invalid_inputs = [None, "", "1,250.5", "1.5d", "0x1A", "nan", "1e999", "1\n2", "١"]

    def generate_field():
        return rng.choice(invalid_inputs if rng.random() < 0.04 else valid_inputs)

    rows = [
        (i, datetime(2021, 1, 4 + i % 3, 23), *(generate_field() for _ in FEATURES))
        for i in range(90)
    ]
    return _inject_duplicates(rng, rows)


def _inject_duplicates(rng, rows):
    rows = rows + rng.sample(rows, len(rows) // 5)
    rng.shuffle(rows)
    return rows
