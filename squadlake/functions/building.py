"""Caching for column expressions that are expensive to build."""

from __future__ import annotations

from collections.abc import Callable
from functools import cache, wraps

from pyspark.sql import Column


def built_once[**P](build: Callable[P, Column]) -> Callable[P, Column]:
    """Memoize an expression builder for calls whose arguments are all column names or constants.

    Each expression node costs several JVM calls, and the JSON parsing expressions have thousands
    of nodes. Without caching, a stream or multi-day run would rebuild them for every batch.
    """
    cached_build = cache(build)

    @wraps(build)
    def wrapper(*args: P.args, **kwargs: P.kwargs) -> Column:
        is_cacheable = all(
            isinstance(arg, str | int | tuple) for arg in (*args, *kwargs.values())
        )
        return (cached_build if is_cacheable else build)(*args, **kwargs)

    return wrapper
