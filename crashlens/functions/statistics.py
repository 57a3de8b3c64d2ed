"""SQL aggregates and expressions for counts, modes, correlation and entropy."""


def total(weight: str, where: str = "true") -> str:
    """Build an aggregate that sums `weight` over matching rows, or returns 0 if none match."""
    return f"coalesce(sum({weight}) FILTER (WHERE {where}), 0L)"


def most_frequent(value: str, count: str, where: str = "true") -> str:
    """Build an aggregate for a frequency table's mode. Ties go to null, then the smallest value."""
    ranked = f"named_struct('rank', -({count}), 'value', {value})"
    return f"(min({ranked}) FILTER (WHERE {where})).value"


def point_biserial(count: str, mean: str, sum_squared_deviations: str) -> str:
    """Build an aggregate for Pearson's r between a column and a 0/1 `label`.

    Expects one summary row per label, with its row count, mean and sum of squared deviations.
    """
    n_0, n_1, mean_0, mean_1 = (
        f"max(double({statistic})) FILTER (WHERE label = {label})"
        for statistic in (count, mean)
        for label in (0, 1)
    )
    between = f"({mean_1} - {mean_0}) * sqrt(try_divide({n_0} * {n_1}, {n_0} + {n_1}))"
    return (
        f"try_divide({between}, hypot({between}, sqrt(sum({sum_squared_deviations}))))"
    )


def weighted_pearson(x: str, y: str, count: str) -> str:
    """Build an aggregate for Pearson's r over a frequency table of integer pairs.

    The result is null if either column is constant.
    """
    xy, xx, yy = (_comoment(a, b, count) for a, b in ((x, y), (x, x), (y, y)))
    return f"try_divide({xy}, greatest(abs({xy}), sqrt({xx}) * sqrt({yy})))"


def _comoment(a: str, b: str, count: str) -> str:
    """Build n * sum(ab) - sum(a) * sum(b), exact up to 38 digits with a fallback to doubles."""
    n = f"CAST({count} AS decimal(18, 0))"
    n_rows = f"sum({n})"
    sum_a = f"sum({n} * {a})"
    sum_b = f"sum({n} * {b})"
    sum_ab = f"sum({n} * (bigint({a}) * {b}))"
    exact = f"try_subtract(try_multiply({n_rows}, {sum_ab}), try_multiply({sum_a}, {sum_b}))"
    return f"coalesce(double({exact}), double({n_rows}) * {sum_ab} - double({sum_a}) * {sum_b})"


def weighted_entropy(a: str, b: str) -> str:
    """Build SQL for the entropy in bits of two class weights, times their sum (0 log 0 = 0)."""
    terms = (
        f"IF(({w}) > 0, ({w}) * log2((({a}) + ({b})) / ({w})), 0D)" for w in (a, b)
    )
    return f"({' + '.join(terms)})"
