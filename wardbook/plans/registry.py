"""Cancer registry: first malignant diagnoses per person and site, and the way to radiotherapy."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardbook.functions.scalar import seconds_between
from wardbook.plans.common import panel_answers
from wardbook.plans.patients import MPI_DUPLICATE_CLUSTERS_SQL, mpi_duplicate_clusters
from wardbook.sources.tables import Tables

MALIGNANT = "3"
DAY_SECONDS = 86400
