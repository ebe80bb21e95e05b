"""Fibonacci numbers as a pure column expression (no UDF, no shuffle).

The service answers ``fib(n) = n`` for ``n <= 1`` (negatives included) and
``fib(n - 1) + fib(n - 2)`` otherwise, in signed 64-bit arithmetic that wraps
on overflow.  For ``0 <= n <= 92`` the exact values fit in BIGINT and come from
a constant lookup array; beyond that the wrapped value is computed with
fast doubling modulo 2**64 inside Catalyst, O(log n) per row.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

LAST_EXACT_N = 92  # fib(92) is the largest Fibonacci number that fits a signed 64-bit long


def _exact_table(last: int) -> list[int]:
    values = [0, 1]
    while len(values) <= last:
        values.append(values[-1] + values[-2])
    return values


FIB_EXACT = _exact_table(LAST_EXACT_N)

_TWO64 = 2**64
_TWO32 = 2**32
_DEC = "decimal(38,0)"


def _dec(value) -> Column:
    c = value if isinstance(value, Column) else F.lit(Decimal(value))
    return c.cast(_DEC)


def _mulmod(x: Column, y: Column) -> Column:
    """``x * y mod 2**64`` for ``0 <= x, y < 2**64``, every product below 10**38."""
    y_hi = F.floor(y / _dec(_TWO32)).cast(_DEC)
    y_lo = F.pmod(y, _dec(_TWO32)).cast(_DEC)
    hi = F.pmod(x * y_hi, _dec(_TWO32)).cast(_DEC) * _dec(_TWO32)
    return F.pmod(hi.cast(_DEC) + (x * y_lo).cast(_DEC), _dec(_TWO64)).cast(_DEC)


def _wrapped(n: Column) -> Column:
    """fib(n) mod 2**64 as a signed BIGINT, for n >= 0 (fast doubling over n's bits).

    Each bit takes two accumulator steps so that no sub-expression is repeated:
    the doubling step maps (fib(k), fib(k+1)) to (fib(2k), fib(2k+1)), and the
    bit step advances to (fib(2k+1), fib(2k+2)) when the bit is set.
    """
    start = F.struct(_dec(0).alias("a"), _dec(1).alias("b"))
    bits = F.length(F.bin(n))

    def step(acc: Column, i: Column) -> Column:
        a, b = acc["a"], acc["b"]
        # fib(2k) = fib(k) * (2 fib(k+1) - fib(k)); fib(2k+1) = fib(k)^2 + fib(k+1)^2
        two_b_minus_a = F.pmod((b * _dec(2)).cast(_DEC) - a + _dec(_TWO64), _dec(_TWO64)).cast(_DEC)
        doubled = F.struct(
            _mulmod(a, two_b_minus_a).alias("a"),
            F.pmod(_mulmod(a, a) + _mulmod(b, b), _dec(_TWO64)).cast(_DEC).alias("b"),
        )
        bit = bits - 1 - F.floor(i / 2).cast("int")
        is_set = F.call_function("shiftright", n, bit).bitwiseAND(F.lit(1)) == 1
        advanced = F.struct(b.alias("a"), F.pmod(a + b, _dec(_TWO64)).cast(_DEC).alias("b"))
        return F.when(F.pmod(i, F.lit(2)) == 0, doubled).when(is_set, advanced).otherwise(acc)

    unsigned = F.aggregate(F.sequence(F.lit(0), bits * 2 - 1), start, step)["a"]
    signed = F.when(unsigned >= _dec(2**63), unsigned - _dec(_TWO64)).otherwise(unsigned)
    return signed.cast("bigint")


def fibonacci(n: Column | str) -> Column:
    """The service's answer to request ``n`` (BIGINT, null for a null ``n``)."""
    n = F.col(n) if isinstance(n, str) else n
    table = F.array(*[F.lit(v).cast("bigint") for v in FIB_EXACT])
    return (
        F.when(n.isNull(), F.lit(None).cast("bigint"))
        .when(n <= 1, n.cast("bigint"))
        .when(n <= LAST_EXACT_N, F.element_at(table, n + 1))
        .otherwise(_wrapped(n))
    )


def fibonacci_label(n: Column | str, fib: Column | str) -> Column:
    """The line the master prints for a reply: ``Fib <n>: <fib>``."""
    n = F.col(n) if isinstance(n, str) else n
    fib = F.col(fib) if isinstance(fib, str) else fib
    return F.concat(F.lit("Fib "), n.cast("string"), F.lit(": "), fib.cast("string"))
