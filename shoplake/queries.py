"""Query registry: public functions in the modules below that take ``(spark, source)``, by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from shoplake.audit import queries as audit
from shoplake.clickstream import queries as clickstream
from shoplake.features import queries as features
from shoplake.gold import queries as gold
from shoplake.models import queries as models
from shoplake.quality import queries as quality
from shoplake.reports import customers, explorer, operations, products, revenue
from shoplake.silver import queries as silver

_LAYER_MODULES = (silver, gold, features, quality)
_REPORT_MODULES = (revenue, customers, products, operations, explorer)

QUERIES: dict[str, Callable[..., DataFrame]] = {
    name: function
    for module in (*_LAYER_MODULES, *_REPORT_MODULES, clickstream, models, audit)
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__
    and not name.startswith("_")
    and "source" in inspect.signature(function).parameters
}
