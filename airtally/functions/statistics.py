"""Statistical functions that Spark lacks, or defines differently for degenerate groups."""


def is_non_constant(value: str) -> str:
    """Build an aggregate that checks for multiple distinct values in a group.

    Compares min and max because a variance check is prone to floating-point error.
    """
    return f"(min({value}) < max({value}))"


def correlation(x: str, y: str) -> str:
    """Build a Pearson correlation aggregate for non-null inputs. Evaluates to null if either is constant."""
    pearson = f"try_divide(covar_pop({x}, {y}), stddev_pop({x}) * stddev_pop({y}))"
    return f"IF({is_non_constant(x)} AND {is_non_constant(y)}, {pearson}, NULL)"


def student_t_upper_tail(t: str, dof: str) -> str:
    """Return SQL for P(T > ``t``) under Student's t-distribution with ``dof`` degrees of freedom.

    For numerical stability, uses whichever of two equivalent incomplete beta forms keeps the
    argument away from 1.
    """
    t_squared = f"({t} * {t})"
    two_tailed_prob = _incomplete_beta(
        f"{dof} / ({dof} + {t_squared})", f"{dof} / 2", "0.5"
    )
    central_prob = _incomplete_beta(
        f"{t_squared} / ({dof} + {t_squared})", "0.5", f"{dof} / 2"
    )
    tail_prob = f"(IF({t_squared} > 1, {two_tailed_prob}, 1 - {central_prob}) / 2)"
    return f"CASE WHEN {t} >= 0 THEN {tail_prob} WHEN {t} < 0 THEN 1 - {tail_prob} END"


def _incomplete_beta(x: str, a: str, b: str) -> str:
    """Return SQL for the regularised incomplete beta function from Commons Math, which ships with Spark."""
    return (
        "double(java_method('org.apache.commons.math3.special.Beta', 'regularizedBeta',"
        f" double({x}), double({a}), double({b})))"
    )
