"""digestline: contact-centre activity digests on Apache Spark.

The library turns CRM activity exports (emails, tasks, phone calls) into
touchpoint events, lands event topics into tables, builds one summarisation
prompt per customer, runs caller-supplied text and image models over those
prompts, and answers list and lookup queries on the stored feedback.

Every operator is a ``DataFrame -> DataFrame`` function built from Spark's
own expressions, so Catalyst prunes columns, pushes filters into the scans
and plans partial aggregation; Python runs only inside the model stages and
two order-dependent helpers.
"""

__version__ = "0.1.0"

import sys as _sys

try:
    # Python workers run the model stages and two order-dependent helpers;
    # shipping this package by value means workers need not have it installed.
    from pyspark import cloudpickle as _cloudpickle

    _cloudpickle.register_pickle_by_value(_sys.modules[__name__])
except (ImportError, AttributeError, ValueError):
    pass
