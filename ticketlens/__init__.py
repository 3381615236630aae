"""ticketlens: service-request analytics on Spark DataFrames.

Demand analysis (weather, territory, holidays, forecasts), leakage-safe
resolution features and models, and a budgeted priority queue for city
hotline tickets.  Every operator takes and returns DataFrames.
"""

__version__ = "0.1.0"


def _ship_by_value() -> None:
    """Pickle this package's functions by value inside Spark UDFs.

    Executors then need no installed copy of the package to run its
    Arrow UDFs; only pyspark, numpy and pandas must be present there.
    """
    try:
        import sys

        from pyspark import cloudpickle

        cloudpickle.register_pickle_by_value(sys.modules[__name__])
    except (ImportError, AttributeError, ValueError):
        pass


_ship_by_value()
