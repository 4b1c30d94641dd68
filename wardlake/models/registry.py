"""Model registry: saved models with their training parameters and evaluation metrics."""

import json
import re
from collections.abc import Mapping
from dataclasses import asdict

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from wardlake.sources.tables import Output
from wardlake.workspace import list_dir
