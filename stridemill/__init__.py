"""Spark jobs for activity recognition from body-worn accelerometers."""

import sys

from pyspark import cloudpickle

from stridemill.session import build_session
from stridemill.settings import Settings

__all__ = ["Settings", "build_session"]

# Pickle by value so that helpers used in Python tasks are serialised with those tasks and
# executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
