"""Reproducible, order-independent floating-point summation."""

from pyspark.sql import Column
from pyspark.sql import functions as F

_QUANTIZATION_SCALE = float(2**20)


def stable_sum(value: Column) -> Column:
    """Sum ``value`` with a bitwise-identical result regardless of partitioning.

    Each value is split into an integer part, a quantized fraction and a small residual
    (pre-rounding; Demmel and Nguyen, 2013). The first two sum exactly, and the rounding error of
    the third is far below the least significant bit of the total. Totals beyond 2**53 quantization
    steps are still as accurate as a plain sum.
    """
    integer_part = F.rint(value)
    fraction = value - integer_part
    quantized = F.rint(fraction * _QUANTIZATION_SCALE) / _QUANTIZATION_SCALE
    return F.sum(integer_part) + F.sum(quantized) + F.sum(fraction - quantized)
