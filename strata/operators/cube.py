"""The sales cube: three summed measures by any customer, product or
product-and-customer attribute, with slices, subtotals and drill-down.

A cube query never materialises the star.  It joins the product attributes
it needs (the product dimension is one row per key), sums the measures per
customer id and product attribute values (map-side partial aggregation
collapses a customer that holds a large share of the lines before the
shuffle), and only then looks the customers up.  The sums are weighted by
how often the star repeats a line, so every result equals summing the full
star:

* the star joins each fact row to every customer row with its id, so a
  customer id with ``m`` dimension rows weighs ``m``;
* when the facts are raw sales lines whose customer id is not yet looked up,
  the fact itself repeats a line once per customer row, so such lines weigh
  ``m`` once more.

Product keys are dense numbers, one row each, so the product join never
repeats a line.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strata.operators.broadcast import broadcast_if_small, counted_rows, dealt_out
from strata.schemas import DIM_CUSTOMERS_COLUMNS, DIM_PRODUCTS_COLUMNS, MEASURES

CUSTOMER_ATTRIBUTES = tuple(DIM_CUSTOMERS_COLUMNS)
PRODUCT_ATTRIBUTES = tuple(DIM_PRODUCTS_COLUMNS)
# The fact-derived attribute: the pair (product_key, customer_id), labelled by product_key.
PAIR_ATTRIBUTE = ("product_key", "customer_id")
ATTRIBUTES = CUSTOMER_ATTRIBUTES + PRODUCT_ATTRIBUTES

# Lines that a task sums at the finest grain, where it may have to keep as many sums (about 200 bytes each).
LINES_PER_TASK = 500_000

_REF = "__customer_ref"
_MULT = "__customer_rows"


def _members_filter(col: Column, values: Sequence[object]) -> Column:
    """Exact match against a member list; None in the list selects the NULL member."""
    present = [v for v in values if v is not None]
    cond = col.isin(present) if present else F.lit(False)
    if any(v is None for v in values):
        cond = cond | col.isNull()
    return cond


@dataclass(frozen=True)
class SalesCube:
    """A fact source and the two dimensions of the cube.

    ``facts`` holds ``product_key``, ``customer_id`` and the three measures,
    at any grain: the published fact, the stored key-grain cube, or sales
    lines whose ``customer_id`` is the raw id still to be looked up
    (``customers_resolved=False``).
    """

    facts: DataFrame
    dim_customers: DataFrame
    dim_products: DataFrame
    customers_resolved: bool = True

    # -- fact grain -------------------------------------------------------

    def fact_measures(self, keys: Sequence[str], measures: Sequence[str] = MEASURES) -> DataFrame:
        """Measures summed per ``keys`` and ``customer_id`` at fact grain.

        ``keys`` are columns of ``facts``.  Raw lines are summed per raw id
        first, then looked up: unknown ids become NULL and each line counts
        once per customer row, as the fact repeats it.
        """
        sums = [F.sum(m).alias(m) for m in measures]
        if self.customers_resolved:
            return self.facts.groupBy(*keys, "customer_id").agg(*sums)
        pre = self.facts.groupBy(*keys, F.col("customer_id").alias(_REF)).agg(*sums)
        mult = broadcast_if_small(self.dim_customers.groupBy("customer_id").agg(F.count(F.lit(1)).alias(_MULT)))
        joined = pre.join(mult, pre[_REF] == mult["customer_id"], "left")
        weight = F.coalesce(F.col(_MULT), F.lit(1))
        return joined.groupBy(*keys, mult["customer_id"]).agg(
            *[F.sum(F.col(m) * weight).alias(m) for m in measures]
        )

    def key_grain(self) -> DataFrame:
        """Measures per (product_key, customer_id) of the fact: the cube's finest grain.

        Most pairs have a single line.  So lines are dealt out before they are summed, else a task that reads a large
        file would keep nearly all of its lines in memory.  The tasks grow in number with the lines, not in size.
        """
        dealt = replace(self, facts=dealt_out(self.facts, counted_rows(self.facts), LINES_PER_TASK, "product_key", "customer_id"))
        return dealt.fact_measures(["product_key"]).select("product_key", "customer_id", *MEASURES)

    def totals(self) -> DataFrame:
        """Grand totals of the measures over the fact."""
        if self.customers_resolved:
            return self.facts.agg(*[F.sum(m).alias(m) for m in MEASURES])
        return self.fact_measures([]).agg(*[F.sum(m).alias(m) for m in MEASURES])

    # -- star grain -------------------------------------------------------

    def measures(
        self,
        by: Sequence[str],
        grouping_sets: Sequence[Sequence[str]] | None = None,
        members: Mapping[str, Sequence[object]] | None = None,
        measures: Sequence[str] = MEASURES,
    ) -> DataFrame:
        """Measures of the star by attributes ``by``.

        ``members`` slices the cube first (attribute -> allowed members, None
        for the NULL member).  ``grouping_sets`` lists subsets of ``by`` to
        total over; each row then carries ``<attr>_total`` flags telling an
        "All" level from a NULL member.
        """
        members = dict(members or {})
        unknown = [a for a in list(by) + list(members) if a not in ATTRIBUTES]
        if unknown:
            raise ValueError(f"not cube attributes: {unknown}")
        needed = list(dict.fromkeys(list(by) + list(members)))
        prod_attrs = [a for a in PRODUCT_ATTRIBUTES if a in needed and a != "product_key"]
        cust_attrs = [a for a in CUSTOMER_ATTRIBUTES if a in needed]
        keep_product_key = "product_key" in needed

        base = self.facts.select("product_key", F.col("customer_id").alias(_REF), *measures)
        if prod_attrs:
            dim = broadcast_if_small(self.dim_products.select(F.col("product_key").alias("__product"), *prod_attrs), row_bytes=32 * (2 + len(prod_attrs)))
            base = base.join(dim, base["product_key"] == dim["__product"], "left").drop("__product")
        for attr in [a for a in members if a in PRODUCT_ATTRIBUTES]:
            base = base.where(_members_filter(F.col(attr), members[attr]))

        pre_keys = [_REF, *(["product_key"] if keep_product_key else []), *prod_attrs]
        pre = base.groupBy(*pre_keys).agg(*[F.sum(m).alias(m) for m in measures])

        if cust_attrs:
            dim = self.dim_customers.select(F.col("customer_id").alias("__cid"), *cust_attrs)
            if not self.customers_resolved:
                dim = dim.withColumn(_MULT, F.count(F.lit(1)).over(Window.partitionBy("__cid")))
            dim = broadcast_if_small(dim, row_bytes=32 * (2 + len(cust_attrs)))
            joined = pre.join(dim, pre[_REF] == dim["__cid"], "left")
            weight = None if self.customers_resolved else F.coalesce(F.col(_MULT), F.lit(1))
        else:
            # Only customers with several rows weigh more than 1.  Where these few can be broadcast, lines need no sums per customer.
            repeated = self.dim_customers.groupBy(F.col("customer_id").alias("__cid")).agg(F.count(F.lit(1)).alias(_MULT)).where(F.col(_MULT) > 1)
            mult = broadcast_if_small(repeated, row_bytes=32)
            pre = pre if mult is repeated else base
            joined = pre.join(mult, pre[_REF] == mult["__cid"], "left")
            m = F.coalesce(F.col(_MULT), F.lit(1))
            weight = m if self.customers_resolved else m * m
        for attr in [a for a in members if a in CUSTOMER_ATTRIBUTES]:
            joined = joined.where(_members_filter(F.col(attr), members[attr]))

        aggs = [F.sum(F.col(x) if weight is None else F.col(x) * weight).alias(x) for x in measures]
        if grouping_sets is None:
            return joined.groupBy(*by).agg(*aggs).select(*by, *measures)
        values = {x: F.col(x) if weight is None else F.col(x) * weight for x in measures}
        rows = joined.select(*by, *[v.alias(x) for x, v in values.items()], F.lit(True).alias("__sold"))
        # A grand total has its row even when nothing was sold, so one blank row goes along, which no other level shows.
        blank = rows.sparkSession.range(1).select(*[F.lit(None).cast(f.dataType).alias(f.name) for f in rows.schema])
        flags = {a: F.grouping(a) == 1 for a in by}
        sums = [F.sum(x).alias(x) for x in measures]
        sets = [[F.col(a) for a in s] for s in grouping_sets]
        out = rows.unionAll(blank).groupingSets(sets, *by).agg(*sums, *[f.alias(f"{a}_total") for a, f in flags.items()], F.count("__sold").alias("__rows"))
        total = reduce(Column.__and__, [F.col(f"{a}_total") for a in by], F.lit(True))
        return out.where((F.col("__rows") > 0) | total).select(*by, *[f"{a}_total" for a in by], *measures)


def dimension_members(dim: DataFrame, attr: str) -> DataFrame:
    """Distinct members of an attribute with their 1-based position in
    ascending binary order, NULL first (members without sales included)."""
    from strata.operators.numbering import number_rows

    distinct = dim.select(attr).distinct()
    numbered = number_rows(distinct, [F.col(attr).asc_nulls_first()], "member_order")
    return numbered.select(attr, F.col("member_order").cast("int").alias("member_order"))
