"""Column expression helpers shared by several jobs."""

from collections.abc import Callable, Iterable
from http import HTTPStatus
from typing import Any

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType


def is_success() -> Column:
    """Check whether the row's HTTP ``status`` is 2xx."""
    return F.col("status").between(200, 299)


def is_server_failure() -> Column:
    """Check whether ``status`` is a server error (500 or above), which includes requests that got no response."""
    return F.col("status") >= HTTPStatus.INTERNAL_SERVER_ERROR.value


def is_retryable_failure() -> Column:
    """Check whether ``status`` is retryable: a server error or rate limiting (429)."""
    return is_server_failure() | (F.col("status") == HTTPStatus.TOO_MANY_REQUESTS.value)


def evaluate_once(value: Column) -> Column:
    """Wrap ``value`` in a single-row generator so that the optimizer cannot inline it into filters and joins."""
    return F.explode(F.array(value))


def make_arrow_udf(
    func: Callable[[Any], Any], return_type: DataType
) -> Callable[[Column | str], Column]:
    """Wrap a scalar Python function as an Arrow UDF. Filter before applying it: every row is sent to Python."""
    arrow_type = to_arrow_type(return_type)

    def apply(values: pa.Array) -> pa.Array:
        return pa.array(list(map(func, values.to_pylist())), arrow_type)

    return F.arrow_udf(apply, return_type)


def describe_missing_columns(columns: Iterable[str]) -> Column:
    """Return a message such as ``missing a, b`` listing the ``columns`` that are null, or null if there are none."""
    missing = F.concat_ws(", ", *(F.when(F.isnull(name), name) for name in columns))
    return F.when(missing != "", F.concat(F.lit("missing "), missing))
