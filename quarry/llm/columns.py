"""Column names that operators use for themselves, kept apart from those of the caller."""

from __future__ import annotations

import uuid
from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame


def helper_columns(*names: str) -> Callable:
    """Let an operator name columns ``names`` while it works, though its input may have them too.

    Such columns of the first argument are called something else in the meantime. They can
    still be passed to the operator by name.
    """

    def decorate(operator: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
        @wraps(operator)
        def run(frame: DataFrame, *args, **options) -> DataFrame:
            aside = {c: f"{c}_{uuid.uuid4().hex}" for c in frame.columns if c.lower() in names}
            if not aside:
                return operator(frame, *args, **options)
            told = lambda x: aside.get(x, x) if isinstance(x, str) else x
            found = operator(frame.withColumnsRenamed(aside), *map(told, args), **{k: told(x) for k, x in options.items()})
            return found.withColumnsRenamed({new: old for old, new in aside.items()})

        return run

    return decorate
