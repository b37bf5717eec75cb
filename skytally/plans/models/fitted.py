"""Shared result type and scoring helper for fitted models."""

import logging
from collections.abc import Iterable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skytally.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


class ModelResult(NamedTuple):
    """A model's output `rows` and a short evaluation `report`."""

    rows: DataFrame
    report: DataFrame

    def reported(
        self, table_name: str, warehouse: Warehouse | None = None
    ) -> DataFrame:
        """Publish the report to `table_name`, log it, and return the output rows."""
        report = (warehouse or Warehouse.scratch(self.rows.sparkSession)).publish(
            table_name, self.report
        )
        if log.isEnabledFor(logging.INFO):
            for row in report.toLocalIterator():
                log.info("%s: %s", table_name, row.asDict())
        return self.rows


def linear_score(model, features: Iterable[str]) -> Column:
    """Convert a fitted linear model to a column expression that needs no feature vectors.

    Coefficients are rounded so that the result does not depend on task completion order.
    """
    terms = (
        F.col(name) * round(float(coef), 6)
        for name, coef in zip(features, model.coefficients)
    )
    return sum(terms, F.lit(round(model.intercept, 6)))
