"""Integer expressions: prime factorisation and squared norms.

Both are evaluated inside the JVM with higher-order array functions, one row
at a time, so they scale with the table like any other projection.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ByteType, IntegerType, ShortType

# Exponents above 31 cannot divide a 32-bit integer.
MAX_EXPONENT = 31
# Every composite 32-bit integer has a prime factor at most floor(sqrt(2^31 - 1)).
TRIAL_LIMIT = 46340


def primes_up_to(limit: int) -> list[int]:
    """Primes up to ``limit`` by the sieve of Eratosthenes."""
    sieve = bytearray([1]) * (limit + 1)
    sieve[:2] = b"\x00\x00"
    for p in range(2, int(limit**0.5) + 1):
        if sieve[p]:
            sieve[p * p :: p] = bytearray(len(sieve[p * p :: p]))
    return [i for i, is_prime in enumerate(sieve) if is_prime]


def with_prime_factors(df: DataFrame, column: str, out: str = "factors") -> DataFrame:
    """Add ``out``: ascending prime factors of ``column`` with repeats (``array<bigint>``).

    Trial division by the primes up to sqrt(n), taken from a fixed table of
    the 4,792 primes below 46,341, finds the prime factors up to the square
    root.  Each one's exponent is the number of its powers that divide n, and
    what is left after dividing them out is either 1 or one prime above
    sqrt(n).  Values below 2 give ``[1]``; null gives null.  Columns wider than
    32 bits are refused: their values could have factors beyond the table.

    The steps are separate projections so that each intermediate array is
    computed once per row and then referenced, not re-evaluated.
    """
    if not isinstance(df.schema[column].dataType, (ByteType, ShortType, IntegerType)):
        raise TypeError(f"{column} must be an integer column of at most 32 bits")
    x = F.col("_x")
    table = F.expr("array(" + ",".join(map(str, primes_up_to(TRIAL_LIMIT))) + ")").cast("array<bigint>")
    # Only the primes up to sqrt(n) can divide below the root; pi(s) < 1.25506 s / ln s
    # (Rosser and Schoenfeld) bounds how many of them there are, so a prefix suffices.
    root = F.floor(F.sqrt(x.cast("double")))
    bound = F.when(root < 2, F.lit(0)).otherwise(
        F.least(F.lit(4792), F.ceil(F.lit(1.25506) * root / F.log(root)).cast("int") + 1)
    )
    candidates = F.when(bound > 0, F.slice(table, F.lit(1), bound)).otherwise(F.array().cast("array<bigint>"))
    step1 = df.withColumn("_x", F.col(column).cast("bigint")).withColumn(
        "_primes", F.filter(candidates, lambda p: (p * p <= x) & ((x % p) == 0))
    )

    def exponent(p: Column) -> Column:
        powers = F.sequence(F.lit(1), F.lit(MAX_EXPONENT))
        return F.size(
            F.filter(powers, lambda k: (F.pow(p, k) <= x) & ((x % F.pow(p, k).try_cast("bigint")) == 0))
        )

    step3 = step1.withColumn("_pe", F.transform("_primes", lambda p: F.struct(p.alias("p"), exponent(p).alias("e"))))
    step4 = step3.withColumn(
        "_rest", F.aggregate("_pe", x, lambda acc, pe: (acc / F.pow(pe["p"], pe["e"])).cast("bigint"))
    ).withColumn("_rep", F.flatten(F.transform("_pe", lambda pe: F.array_repeat(pe["p"], pe["e"]))))
    factors = F.when(F.col("_rest") > 1, F.concat("_rep", F.array("_rest"))).otherwise(F.col("_rep"))
    result = F.when(x.isNull(), F.lit(None)).when(x < 2, F.array(F.lit(1).cast("bigint"))).otherwise(factors)
    return step4.withColumn(out, result).drop("_x", "_primes", "_pe", "_rest", "_rep")


def squared_norm(values: str | Column) -> Column:
    """Sum of squares of the non-null elements as bigint; 0 for empty, null for null."""
    v = F.col(values) if isinstance(values, str) else values
    zero = F.lit(0).cast("bigint")
    return F.aggregate(v, zero, lambda acc, e: acc + F.coalesce(e.cast("bigint") * e.cast("bigint"), zero))


def non_null_count(values: str | Column) -> Column:
    """Number of non-null elements; null for a null array."""
    v = F.col(values) if isinstance(values, str) else values
    return F.when(v.isNotNull(), F.size(F.filter(v, lambda e: e.isNotNull())))
