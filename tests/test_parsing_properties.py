"""Number parsing against an independent statement of the rule, on random field texts."""

import random
import re

import numpy as np
from pyspark.sql import functions as F

from songlytics.functions.parsing import float_or_zero, int_or_zero

_DECIMAL = re.compile(r"[ \t\n\r\f\v]*([+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)"
                      r"[ \t\n\r\f\v]*")
_INTEGER = re.compile(r"[+-]?[0-9]+")


def expected_float(text: str) -> float:
    match = _DECIMAL.fullmatch(text)
    if not match:
        return 0.0
    with np.errstate(over="ignore"):
        value = np.float32(float(match.group(1)))
    if not np.isfinite(value) or value == 0:
        return 0.0
    return float(value)


def expected_int(text: str) -> int:
    if not _INTEGER.fullmatch(text):
        return 0
    value = int(text)
    return value if -2**31 <= value < 2**31 else 0


def random_texts(seed: int, n: int) -> list[str]:
    rng = random.Random(seed)
    pieces = ["0", "1", "7", "9", "12", ".", "e", "E", "-", "+", " ", "\t", "nan", "inf", "NA",
              "x", "f", "d", "0x", "e38", "e39", "e-46", "Infinity", "05", ";"]
    texts = []
    for _ in range(n):
        texts.append("".join(rng.choice(pieces) for _ in range(rng.randint(0, 6))))
    # Plain numbers of every size, with and without surrounding whitespace.
    for _ in range(n):
        mantissa = f"{rng.uniform(-1e4, 1e4):.{rng.randint(0, 8)}f}"
        exponent = f"e{rng.randint(-50, 50)}" if rng.random() < 0.5 else ""
        texts.append(rng.choice(["", " ", "\t"]) + mantissa + exponent + rng.choice(["", " "]))
    return texts


def test_float_fields_follow_the_rule(spark):
    texts = random_texts(1, 1500)
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = df.select("t", float_or_zero("t").alias("v")).collect()
    for row in got:
        expected = expected_float(row["t"])
        assert row["v"] == expected or abs(row["v"] - expected) <= 1e-6 * abs(expected), row
        assert not (row["v"] == 0 and str(row["v"]).startswith("-")), row


def test_int_fields_follow_the_rule(spark):
    rng = random.Random(2)
    texts = random_texts(3, 500) + [str(rng.randint(-2**40, 2**40)) for _ in range(300)]
    texts += ["+7", "-0", "007", " 7", "7 ", "2.0", "", "99999999999", "2147483647",
              "-2147483648", "2147483648"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    for row in df.select("t", int_or_zero("t").alias("v")).collect():
        assert row["v"] == expected_int(row["t"]), row


def test_whole_lines_split_on_every_separator(spark):
    from songlytics.functions.parsing import field, split_fields
    df = spark.createDataFrame([("a;;b;",), ("",), (";",), ("x",)], "line string")
    fields = split_fields(F.col("line"))
    got = [tuple(r) for r in df.select(*[field(fields, i) for i in range(4)]).collect()]
    assert got == [("a", "", "b", ""), ("", "", "", ""), ("", "", "", ""), ("x", "", "", "")]
