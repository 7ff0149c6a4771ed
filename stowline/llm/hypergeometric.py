"""Exact sampling without replacement, as SQL expressions whose expected cost doesn't grow with population size.

Each variate uses the ratio-of-uniforms method (Stadlober, "The ratio of uniforms approach for generating discrete
random variates", 1990). The uniforms are hashes of a key, so results are deterministic across task retries.
"""

import math

from stowline.functions.text import let

_WIDTH_PER_DEVIATION = 2 * math.sqrt(2 / math.e)
_LEAST_WIDTH = 3 - 2 * math.sqrt(3 / math.e)
# Limit for each of two nested retry loops. Acceptance exceeds 20%, so fewer than 1 in 10**25 draws exhaust both.
_MAX_ATTEMPTS = 16
# Error of Stirling's approximation to log Gamma(z), tabulated from z = 1 until the series is accurate enough.
_STIRLING_REMAINDERS = [
    math.lgamma(z) - (z - 0.5) * math.log(z) + z - math.log(2 * math.pi) / 2
    for z in range(1, 32)
]


def multivariate_hypergeometric(category_sizes: str, draws: str, key: str) -> str:
    """Return SQL for the per-category counts in a sample of size ``draws``. ``category_sizes`` is a SQL array."""
    count = _hypergeometric(
        "colour", "(urn.balls - colour)", "urn.draws", f"{key}, urn.balls"
    )
    # Accumulate the counts in a string, which is much cheaper to append to than an array.
    next_state = "struct(urn.balls - colour AS balls, urn.draws - count AS draws, concat(urn.drawn, ',', count) AS drawn)"
    initial_state = f"struct({array_sum(category_sizes)} AS balls, bigint({draws}) AS draws, '' AS drawn)"
    counts_csv = f"aggregate({category_sizes}, {initial_state}, (urn, colour) -> {let('count', count, next_state)}).drawn"
    return f"CAST(split(substr({counts_csv}, 2), ',') AS ARRAY<BIGINT>)"


def array_sum(array_expr: str) -> str:
    """Return SQL that sums the elements of an array."""
    return f"aggregate({array_expr}, 0L, (so_far, number) -> so_far + number)"


def _hypergeometric(good: str, bad: str, draws: str, key: str) -> str:
    total = f"double({good} + {bad})"
    lower = f"greatest(0L, {draws} - {bad})"
    upper = f"least({good}, {draws})"
    variance = f"{draws} * ({good} / {total}) * ({bad} / {total}) * ({total} - {draws}) / ({total} - 1)"
    envelope = f"""struct(
        {draws} * ({good} / {total}) + 0.5D AS centre,
        {_WIDTH_PER_DEVIATION}D * sqrt({variance} + 0.5D) + {_LEAST_WIDTH}D AS width,
        greatest({lower}, least({upper}, floor(({draws} + 1) * (({good} + 1) / ({total} + 2))))) AS peak
    )"""
    u, v = (
        f"((shiftrightunsigned(xxhash64({key}, turn, attempt, {i}), 12) + 0.5D) / {2**52}D)"
        for i in range(2)
    )
    cells = ("{}", f"{good} - {{}}", f"{draws} - {{}}", f"{bad} - {draws} + {{}}")
    pairs = (
        f"struct({cell.format('hat.peak')} + 1D AS z, {cell.format('tried')} + 1D AS w)"
        for cell in cells
    )
    log_term = _log_gamma_ratio("pair.z", "pair.w")
    log_pmf_ratio = f"aggregate(array({', '.join(pairs)}), 0D, (so_far, pair) -> so_far + {log_term})"
    accepted = f"if(tried >= {lower} AND tried <= {upper} AND 2 * ln({u}) <= {log_pmf_ratio}, tried, NULL)"
    attempt = let(
        "tried", f"floor(hat.centre + hat.width * ({v} - 0.5D) / {u})", accepted
    )
    return f"if({lower} = {upper}, {upper}, {let('hat', envelope, _first_non_null('turn', _first_non_null('attempt', attempt)))})"


def _first_non_null(counter: str, value: str) -> str:
    """Return SQL that retries ``value`` until it is non-null. Remaining attempts are not evaluated."""
    return f"aggregate(sequence(1, {_MAX_ATTEMPTS}), bigint(NULL), (found, {counter}) -> coalesce(found, {value}))"


def _log_gamma_ratio(z: str, w: str) -> str:
    """Return SQL for log(Gamma(z) / Gamma(w)), computed from z - w to preserve precision for large arguments."""
    leading_term = (
        f"({z} - 0.5D) * log1p(({z} - {w}) / {w}) + ({z} - {w}) * (ln({w}) - 1)"
    )
    return f"({leading_term} + {_stirling_remainder(z)} - {_stirling_remainder(w)})"


def _stirling_remainder(z: str) -> str:
    lookup = f"CAST(split('{','.join(map(repr, _STIRLING_REMAINDERS))}', ',') AS ARRAY<DOUBLE>)"
    return f"if({z} <= {len(_STIRLING_REMAINDERS)}, element_at({lookup}, int({z})), (1 - 1 / (30 * {z} * {z})) / (12 * {z}))"
