"""Entry points that read a folder of raw feeds and run one job end to end."""

from slicewise.plans import refresh, reports
from slicewise.plans.inputs import Inputs, StoredInputs, dataset_key, store_for

__all__ = ["Inputs", "StoredInputs", "dataset_key", "refresh", "reports", "store_for"]
