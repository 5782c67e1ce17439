"""Coupon use rates adjusted for the effects of the users who received each coupon.

Coupon use is modelled as the overall rate plus a user effect plus a coupon definition effect,
fitted by least squares with a ridge penalty on all effects. Each user effect has a closed form
given the coupon effects, which leaves one equation per coupon. That system is solved with the
matrix-free conjugate gradient method, keeping every vector in a DataFrame.
"""

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit

from growthledger.coupons.measures import is_used
from growthledger.functions.measures import ratio
from growthledger.operators.skew import join_lookup
from growthledger.storage.folders import cached, materialize

# The solver fails only after this many consecutive iterations without improving on its best residual norm.
MAX_STALLED_ITERATIONS = 25

_COUPON_KEY = "coupon_identifier"


def adjusted_use_rates(
    issued: DataFrame, penalty: float = 10, tolerance: float = 0.0005
) -> DataFrame:
    """Return each coupon's `issued_count`, raw `use_rate` and `adjusted_rate`, its expected rate for average users.

    The adjusted rate is within `tolerance` of the exact solution.
    """
    user_window = Window.partitionBy("user_identifier")
    held = col("held")
    used = col("used")
    weight = col("user_weight")
    # Aggregate to one row per user and coupon, which bounds each user's window by the number of coupons.
    user_coupons = (
        issued.dropna(subset=["user_identifier", _COUPON_KEY])
        .groupBy("user_identifier", _COUPON_KEY)
        .agg(count("*").alias("held"), count_if(is_used()).alias("used"))
        .withColumn("user_weight", held / (F.sum(held).over(user_window) + penalty))
    )
    with cached(user_coupons):
        overall_rate = lit(
            user_coupons.agg(ratio(F.sum(used), F.sum(held))).first()[0]
        ).cast("double")
        excess_uses = used - overall_rate * held
        equations = materialize(
            user_coupons.withColumn(
                "user_surplus", F.sum(excess_uses).over(user_window)
            )
            .groupBy(_COUPON_KEY)
            .agg(
                F.sum(held).alias("issued_count"),
                ratio(F.sum(used), F.sum(held)).alias("use_rate"),
                (F.sum(held * (1 - weight)) + penalty).alias("diagonal"),
                (penalty * (1 + F.sum(weight))).alias("row_sum"),
                F.sum(excess_uses - weight * col("user_surplus")).alias("residual"),
            )
        )
        solution = _solve_conjugate_gradient(
            equations, user_coupons, penalty, tolerance
        )
    return solution.select(
        _COUPON_KEY,
        "issued_count",
        "use_rate",
        (overall_rate + col("effect")).alias("adjusted_rate"),
    )


def _solve_conjugate_gradient(
    equations: DataFrame, user_coupons: DataFrame, penalty: float, tolerance: float
) -> DataFrame:
    """Solve for each coupon's `effect` using conjugate gradients with a Jacobi (diagonal) preconditioner."""
    residual = col("residual")
    direction = col("direction")
    matvec = col("image")
    preconditioned = residual / col("diagonal")
    state = equations.withColumns({"effect": lit(0.0), "direction": lit(0.0)})
    previous_norm = 1.0
    best_norm, stalled_iterations = math.inf, 0
    while stalled_iterations < MAX_STALLED_ITERATIONS:
        # The matrix is diagonally dominant with no positive off-diagonal entries, so this bounds every effect's error.
        error, norm = state.agg(
            F.max(F.abs(residual) / col("row_sum")), F.sum(residual * preconditioned)
        ).first()
        if error is None or error <= tolerance:
            return state
        state = state.withColumn(
            "direction", preconditioned + norm / previous_norm * direction
        )
        state = materialize(_with_matvec_product(state, user_coupons, penalty))
        step = norm / state.agg(F.sum(direction * matvec)).first()[0]
        state = state.withColumns(
            {
                "effect": col("effect") + step * direction,
                "residual": residual - step * matvec,
            }
        )
        stalled_iterations = 0 if norm < best_norm else stalled_iterations + 1
        previous_norm = norm
        best_norm = min(norm, best_norm)
    raise ArithmeticError(
        f"rounding errors keep the coupon effects from coming within {tolerance}"
    )


def _with_matvec_product(
    state: DataFrame, user_coupons: DataFrame, penalty: float
) -> DataFrame:
    """Set `image` to the matrix times `direction` in one pass over `user_coupons`, already partitioned by user."""
    user_total = F.sum(col("held") * col("direction")).over(
        Window.partitionBy("user_identifier")
    )
    absorbed = (
        join_lookup(user_coupons, state.select(_COUPON_KEY, "direction"), _COUPON_KEY)
        .withColumn("absorbed", col("user_weight") * user_total)
        .groupBy(_COUPON_KEY)
        .agg(F.sum("absorbed").alias("absorbed"))
    )
    matvec = (col("issued_count") + penalty) * col("direction") - col("absorbed")
    return (
        state.join(absorbed, _COUPON_KEY).withColumn("image", matvec).drop("absorbed")
    )
