"""Variation points, renamed classes, requirements between blocks and relation history, on made-up comparison rows."""

import random
from datetime import datetime

from variantgraph.operators.history import relation_history

METHODS = "program1 string, class1 string, method1 string, params1 string, program2 string, class2 string, method2 string, params2 string"


def rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_relation_history(spark):
    def at(day):
        return datetime(2024, 1, day)

    def row(method, result, day):
        return ("a", "X", method, None, "b", "Y", method, "p", result, at(day))

    compared = [
        row("m", "USE", 1), row("m", "USE", 1), row("m", "USE", 2),  # still the same relation
        row("n", "EXTENSION", 3), row("n", "NULL", 4),  # mixed for a day
        row("m", "NULL", 5), row("m", "OVERLOADING", 7), row("m", "USE", 7),  # none for two days; the least label counts
        row("n", None, 8), ("a", None, "m", None, "b", "Y", "m", "p", "USE", at(9)),
    ]
    found = relation_history(spark.createDataFrame(compared, f"{METHODS}, result string, compared_at timestamp"))
    assert [r[4:] for r in rows(found.orderBy("valid_from"))] == sorted([
        ("parametric", at(1), at(3)), ("none", at(3), at(4)), ("parametric", at(4), at(5)), ("overloading", at(7), None),
    ], key=lambda r: repr(("a", "b", "X", "Y", *r)))
