"""A model bundle on shared storage: both node tables, the scaler and metadata.

Layout under the bundle folder::

    classifier/   node table of the pump classifier (Parquet)
    regressor/    node table of the volume regressor (Parquet)
    models/       one row per model: kind, link, base_margin, comparison, features
    scaler/       feature, position, mean, scale (Parquet)
    metadata/     one JSON document: date, dataset, counts, features, outputs

No pickles: every part is a table any Spark job can read. Loading fails when
a part is missing.
"""

from __future__ import annotations

import json
from dataclasses import dataclass

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from agrospark.operators.scoring import Ensemble, Node
from agrospark.sources.csv_io import path_exists

PARTS = ("classifier", "regressor", "models", "scaler", "metadata")
NODE_DDL = ("tree_id INT, node_id INT, is_leaf BOOLEAN, feature INT, threshold DOUBLE, "
            "leaf_value DOUBLE, left INT, right INT, missing INT")


@dataclass
class ModelBundle:
    classifier: Ensemble
    regressor: Ensemble
    metadata: dict

    def save(self, spark: SparkSession, path: str) -> str:
        """Write every part under ``path`` (which must not exist yet)."""
        for part, ens in (("classifier", self.classifier), ("regressor", self.regressor)):
            rows = [r[2:] for r in ens.node_rows()]
            spark.createDataFrame(rows, NODE_DDL).coalesce(1).write.mode("errorifexists").parquet(f"{path}/{part}")
        models = [(part, e.model, e.version, e.link, e.base_margin, e.comparison, e.features)
                  for part, e in (("classifier", self.classifier), ("regressor", self.regressor))]
        spark.createDataFrame(models, "part STRING, model STRING, version INT, link STRING, "
                                      "base_margin DOUBLE, comparison STRING, features ARRAY<STRING>") \
            .coalesce(1).write.mode("errorifexists").parquet(f"{path}/models")
        scaler = [(part, i, f, e.mean[i], e.scale[i])
                  for part, e in (("classifier", self.classifier), ("regressor", self.regressor))
                  for i, f in enumerate(e.features)]
        spark.createDataFrame(scaler, "part STRING, position INT, feature STRING, mean DOUBLE, scale DOUBLE") \
            .coalesce(1).write.mode("errorifexists").parquet(f"{path}/scaler")
        spark.createDataFrame([(json.dumps(self.metadata, sort_keys=True, default=str),)], "value STRING") \
            .coalesce(1).write.mode("errorifexists").text(f"{path}/metadata")
        return path

    @staticmethod
    def load(spark: SparkSession, path: str) -> ModelBundle:
        missing = [p for p in PARTS if not path_exists(spark, f"{path}/{p}")]
        if missing:
            raise FileNotFoundError(f"model bundle at {path} lacks {', '.join(missing)}")
        models = {r["part"]: r for r in spark.read.parquet(f"{path}/models").collect()}
        scaler = spark.read.parquet(f"{path}/scaler").orderBy("part", "position").collect()
        ensembles = {}
        for part in ("classifier", "regressor"):
            m = models.get(part)
            if m is None:
                raise FileNotFoundError(f"model bundle at {path} lacks the {part} description")
            rows = [s for s in scaler if s["part"] == part]
            ens = Ensemble(model=m["model"], version=m["version"], link=m["link"],
                           base_margin=m["base_margin"], comparison=m["comparison"],
                           features=list(m["features"]), mean=[s["mean"] for s in rows],
                           scale=[s["scale"] for s in rows])
            for r in spark.read.parquet(f"{path}/{part}").collect():
                ens.trees.setdefault(r["tree_id"], {})[r["node_id"]] = Node(
                    node_id=r["node_id"], is_leaf=r["is_leaf"], feature=r["feature"],
                    threshold=r["threshold"], leaf_value=r["leaf_value"], left=r["left"],
                    right=r["right"], missing=r["missing"])
            ensembles[part] = ens
        meta_rows = spark.read.text(f"{path}/metadata").select(F.col("value")).collect()
        if not meta_rows:
            raise FileNotFoundError(f"model bundle at {path} has empty metadata")
        return ModelBundle(ensembles["classifier"], ensembles["regressor"], json.loads(meta_rows[0]["value"]))
