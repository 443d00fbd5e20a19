"""Registry of predefined plans by name, used by the CLI and the tests."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from flatworth.plans import (
    curation,
    drills,
    encoding,
    loading,
    marts,
    monitoring,
    pricing,
    publishing,
    serving,
    training,
)

# A plan is any function that one of these modules defines with a ``data_dir`` parameter.
PLANS: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    name: function
    for module in (
        publishing,
        loading,
        drills,
        encoding,
        training,
        pricing,
        serving,
        monitoring,
        curation,
        marts,
    )
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__
    and "data_dir" in inspect.signature(function).parameters
}
