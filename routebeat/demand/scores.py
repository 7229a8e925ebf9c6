"""Regression error metrics for demand predictions."""

from routebeat.demand.features import TARGET

# SQL aggregate expressions over the label and `prediction` columns.
ERROR_METRICS = {
    "mae": f"avg(abs(prediction - {TARGET}))",
    "rmse": f"sqrt(avg((prediction - {TARGET}) * (prediction - {TARGET})))",
}
