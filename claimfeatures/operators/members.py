"""Member ids that mean the same person."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimfeatures.operators.components import components

# In the names of ids, unique ids come before plain ones: the smallest name of
# a person is a unique id wherever there is one.
UNIQUE, PLAIN = "0", "1"


def member_identities(lines: DataFrame) -> DataFrame:
    """(kind, id, person_id, n_ids): every plain and unique member id with the
    person it belongs to.

    Two ids belong together if a line carries both, or through any chain of
    such lines. A person is named by the smallest unique id, else by the
    smallest plain one. Empty ids count as missing; an equal text in both
    columns is still two ids.
    """
    def name(prefix: str, column: str):
        return F.when(F.length(column) > 0, F.concat(F.lit(prefix), column))

    met = lines.select(name(PLAIN, "member_id").alias("a"), name(UNIQUE, "member_id_unique").alias("b")).distinct()
    ids = met.select(F.explode(F.array("a", "b")).alias("node")).filter("node is not null").distinct()
    linked = components(met.filter("a is not null and b is not null"))
    people = ids.join(linked, "node", "left").select("node", F.coalesce("component", "node").alias("person"))
    sizes = people.groupBy("person").agg(F.count(F.lit(1)).alias("n_ids"))

    def kind(column: str):
        return F.when(F.col(column).startswith(UNIQUE), "unique").otherwise("plain")

    return people.join(sizes, "person").select(
        kind("node").alias("kind"),
        F.expr("substring(node, 2)").alias("id"),
        F.concat(kind("person"), F.lit(":"), F.expr("substring(person, 2)")).alias("person_id"),
        "n_ids",
    )
