"""Training, validation, tracking and persistence of forecasting models."""

from pyspark import cloudpickle

from tickwright.models import moments, nodes, penalties

cloudpickle.register_pickle_by_value(moments)
cloudpickle.register_pickle_by_value(nodes)
cloudpickle.register_pickle_by_value(penalties)
