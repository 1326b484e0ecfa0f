"""Tests for incremental per-batch updates to the restated report. All lines are synthetic."""

import math
import sys
from dataclasses import replace
from fractions import Fraction

import pytest
from pyspark.sql.functions import col

from rillworks.functions import numbers
from rillworks.streaming import versions
from tests.test_drop_folder import drop


def make_csv_line(area, value, city="Aton"):
    return f"Z{area},{city},Theft,Carts,{value},2016,5"


@pytest.mark.parametrize("sign", [1, -1])
def test_decompose_double_is_exact_across_all_magnitudes(spark, sign):
    powers = [2.0**exponent for exponent in range(-1074, 1024)]
    adjacent = [
        math.nextafter(power, direction)
        for power in powers
        for direction in (0, math.inf)
    ]
    values = [
        (sign * value,) for value in (*powers, *adjacent, 0.1, sys.float_info.max)
    ]
    parts_df = spark.createDataFrame(values, "x double").select(
        "x", *numbers.decompose_double(col("x"))
    )
    assert all(
        Fraction(x) == mantissa * Fraction(2) ** exponent
        for x, mantissa, exponent in parts_df.collect()
    )
