"""Define expressions in SQL so that DataFrame code and SQL views share one definition."""

from collections.abc import Callable
from functools import wraps

from pyspark.sql import Column
from pyspark.sql.functions import expr


def from_sql(build: Callable[..., str]) -> Callable[..., Column]:
    """Decorate a function that builds SQL from column names so that it returns a Column.

    The original SQL builder remains available as the ``sql`` attribute.
    """

    @wraps(build)
    def wrapper(*args) -> Column:
        return expr(build(*args))

    wrapper.sql = build
    return wrapper
