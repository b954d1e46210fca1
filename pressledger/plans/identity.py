"""Advertiser identity groups: account numbers and names linked by the
number-name pairs that the strategic list and the job lines share."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pressledger.functions.text import key_fold_numeric
from pressledger.operators.graph import connected_components
from pressledger.plans.inputs import Inputs
from pressledger.session import checkpoint_dir

# Node ids carry their kind as a prefix, so that every number sorts before
# every name and a component's smallest id is its smallest number key, or
# its smallest name key when it has no number.
_NUMBER, _NAME = "0", "1"


def _pairs(df: DataFrame, number: str, name: str) -> DataFrame:
    return df.select(key_fold_numeric(number).alias("n"), key_fold_numeric(name).alias("m"))


def account_identity(inputs: Inputs) -> DataFrame:
    """One row per number or name node with its group id and group size."""
    pairs = _pairs(inputs["strategic_accounts"], "Account_Number", "Complete_Name").unionByName(
        _pairs(inputs["market_job_lines"], "Child_Acct_No", "Child_Acct_Name")
    )
    # Distinct number-name pairs, materialised once in the checkpoint folder:
    # both the node list and the edge list are read from them.
    checkpoint_dir(inputs.spark)
    pairs = pairs.distinct().checkpoint(eager=True)
    number_nodes = pairs.where(F.col("n").isNotNull()).select(F.concat(F.lit(_NUMBER), "n").alias("node"))
    name_nodes = pairs.where(F.col("m").isNotNull()).select(F.concat(F.lit(_NAME), "m").alias("node"))
    nodes = number_nodes.unionByName(name_nodes).distinct()
    edges = pairs.where(F.col("n").isNotNull() & F.col("m").isNotNull()).select(
        F.concat(F.lit(_NUMBER), "n").alias("a"), F.concat(F.lit(_NAME), "m").alias("b")
    )
    labelled = connected_components(nodes, edges)
    # stored, so that the join below can be split at a large group
    sizes = labelled.groupBy("component").agg(F.count(F.lit(1)).alias("members")).checkpoint(eager=True)
    return labelled.join(sizes, "component").select(
        F.when(F.substring("node", 1, 1) == _NUMBER, "number").otherwise("name").alias("kind"),
        F.expr("substring(node, 2)").alias("node"),
        F.expr("substring(component, 2)").alias("group_id"),
        "members",
    )


def account_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group account numbers and names that refer to the same advertiser."""
    return account_identity(Inputs(spark, data_dir))
