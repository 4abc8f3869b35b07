"""Mini-batch k-means in which a post's weight decays exponentially with its age."""

from dataclasses import dataclass
from datetime import date

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, datediff, lit

from topicloom.operators.centroids import Centroids, cluster_sums
from topicloom.operators.matrices import to_list_array, to_matrix, normalize_rows
from topicloom.operators.scaling import create_local_dataframe
from topicloom.sources.scratch import checkpoint


@dataclass(frozen=True)
class MovingCentres:
    """Per-cluster state: the centre, its decayed weight at ``as_of`` and its observation count."""

    centres: np.ndarray
    weights: np.ndarray
    sightings: np.ndarray
    as_of: date | None

    @classmethod
    def starting_at(cls, initial: Centroids) -> "MovingCentres":
        return cls(
            initial.means,
            initial.sizes.astype(float),
            np.zeros_like(initial.sizes),
            None,
        )

    @classmethod
    def from_frame(cls, df: DataFrame) -> "MovingCentres":
        """Restore the state from a DataFrame produced by :meth:`to_frame`."""
        table = df.toArrow().sort_by("cluster_id")
        return cls(
            to_matrix(table["centre"].combine_chunks()),
            table["weight"].to_numpy(),
            table["sightings"].to_numpy(),
            table["as_of"][0].as_py(),
        )

    def to_frame(self, spark: SparkSession, initial: Centroids) -> DataFrame:
        """Return the state as a DataFrame with one row per cluster.

        ``drift`` is the cosine distance from the ``initial`` centroid, or null if there was none.
        """
        cosines = (normalize_rows(self.centres) * normalize_rows(initial.means)).sum(
            axis=1
        )
        return create_local_dataframe(
            spark,
            cluster_id=np.arange(initial.k, dtype=np.int32),
            as_of=pa.array([self.as_of] * initial.k, pa.date32()),
            sightings=self.sightings,
            weight=self.weights,
            drift=pa.array(np.clip(1 - cosines, 0, 2), mask=~initial.means.any(axis=1)),
            centre=to_list_array(self.centres),
        )

    def follow(self, embedded: DataFrame, half_life_days: float) -> "MovingCentres":
        """Move each centre towards the embedded rows nearest to it.

        A row's weight halves for every ``half_life_days`` between its ``day`` and the latest day
        seen, so a late-arriving row has the same weight as if it had arrived on time.
        """
        k, dim = self.centres.shape
        nearest = Centroids(self.sightings, self.centres).nearest("vector")
        assigned = embedded.withColumn("cluster_id", nearest.cluster_id)
        members = checkpoint(assigned).filter(col("known_terms") > 0)
        by_cluster = members.groupBy("cluster_id")
        cluster_stats = by_cluster.agg(count("*"), F.min("day"), F.max("day")).collect()
        if not cluster_stats:
            return self
        cluster_ids, counts, first_days, last_days = zip(*cluster_stats)
        previous_as_of = self.as_of or min(first_days)
        as_of = max(previous_as_of, *last_days)

        row_weight = F.pow(0.5, datediff(lit(as_of), "day") / half_life_days)
        batch_weights, sums = cluster_sums(members, k, dim, row_weight)
        weights = (
            self.weights * 0.5 ** ((as_of - previous_as_of).days / half_life_days)
            + batch_weights
        )
        shift = (sums - batch_weights[:, None] * self.centres) / np.where(
            weights > 0, weights, 1
        )[:, None]
        total_counts = self.sightings + np.bincount(cluster_ids, counts, k).astype(
            np.int64
        )
        return MovingCentres(self.centres + shift, weights, total_counts, as_of)
