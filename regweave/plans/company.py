"""Analytics jobs over the company registry tables.

Every job takes ``(spark, tables_dir)``: the folder holding the registry tables
as ``<name>.parquet``.  Jobs return a DataFrame; jobs whose purpose includes
storing a result write it under the session's shared folder first.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from regweave.functions import text as T
from regweave.functions.documents import render
from regweave.functions.money import normalize_amounts, unit_dictionary
from regweave.operators import graph
from regweave.operators.dedup import count_distinct_rows, count_rows, latest_per_key
from regweave.operators.lookup import code_dictionary, decode_industry, decode_province
from regweave.operators.nest import tagged_union
from regweave.operators.ranking import top_k
from regweave.operators.relational import (cross_pairs, label_partitions,
                                          map_partitions, observed_totals, sample_rows)
from regweave.session import shared_dir, use_utc, work_path
from regweave.sources.storage import files_fingerprint, latest_record, upsert
from regweave.sources.tables import Tables

SOLE_PROPRIETOR = "个体户"
PERSON_INVESTOR, COMPANY_INVESTOR = 1, 2


def current_companies(company: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """One row per non-null company id: its latest version (latest ``updatetime``,
    then the smallest row by all columns); with ``columns``, only those columns
    (see :func:`latest_per_key` for why that reads less and is still exact)."""
    return latest_per_key(company, "id", "updatetime", columns=columns)


def _newest(stored: DataFrame | None, changes: DataFrame) -> DataFrame:
    """One row per id of both tables, the latest; at equal times a row of ``changes`` wins."""
    rows = changes.withColumn("_new", F.lit(1))
    if stored is not None:
        rows = stored.withColumn("_new", F.lit(0)).unionByName(rows)
    return latest_per_key(rows, "id", "updatetime", prefer=[F.col("_new").desc()]).drop("_new")


def company_latest_snapshot(spark: SparkSession, tables_dir: str, store: str | None = None) -> DataFrame:
    """Merge the latest increment into the stored company snapshot, one current row per id.

    A new snapshot starts from the company table; later calls only rewrite the
    parts of the table that hold changed companies.  On equal ``updatetime`` an
    increment row wins over a stored row.  ``store`` is the snapshot's folder; by
    default it lies in the shared folder, one for each state of the company table.
    """
    t = Tables(spark, tables_dir)
    if store is None:
        state = f"{t.folder} {files_fingerprint(spark, t.files(['company']))}"
        store = f"{shared_dir(spark)}/company-snapshot-{hashlib.md5(state.encode()).hexdigest()[:12]}"
    company, changes = t["company"], t["company_increment"].select(*t["company"].columns)
    if latest_record(spark, f"{store}/versions")["number"] == 0:
        return upsert(company, store, lambda _, rows: _newest(rows, changes))
    return upsert(changes.where("id is not null"), store, _newest)


def company_codes(t: Tables) -> DataFrame:
    """``(id, code)``: every company with its smallest category code, null without one."""
    ids = t["company"].where(F.col("id").isNotNull()).select("id").distinct()
    codes = (t["company_category"].where(F.col("category_code").isNotNull())
             .groupBy("company_id").agg(F.min("category_code").alias("code")))
    return ids.join(codes, ids.id == codes.company_id, "left").select("id", "code")


def industry_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Companies per industry, by each company's smallest category code."""
    t = Tables(spark, tables_dir)
    per_company = decode_industry(company_codes(t), "code", t["lookup_codes"])
    return per_company.groupBy("industry").agg(F.count(F.lit(1)).alias("companies"))


def _names_of(company: DataFrame, ids: DataFrame) -> DataFrame:
    """``(id, name)`` of the current companies in ``ids`` (one column ``id``); others are cut before the ranking."""
    return current_companies(company.join(ids, "id", "left_semi").select(*company.columns), ["id", "name"])


def _investor_names(t: Tables, investors: DataFrame) -> DataFrame:
    """``(investor_type, investor_id, name)`` for person (human) and company investors among ``investors``."""
    people = t["human"].select(F.lit(PERSON_INVESTOR).alias("investor_type"),
                               F.col("id").alias("investor_id"), "name")
    wanted = investors.where(F.col("investor_type") == COMPANY_INVESTOR).select(F.col("investor_id").alias("id"))
    firms = _names_of(t["company"], wanted).select(
        F.lit(COMPANY_INVESTOR).alias("investor_type"), F.col("id").alias("investor_id"), "name")
    return people.unionByName(firms)


def top_investors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten investors (type and id) with stakes in the most distinct companies."""
    t = Tables(spark, tables_dir)
    inv = (t["company_investor"]
           .where(F.col("investor_type").isin(PERSON_INVESTOR, COMPANY_INVESTOR)
                  & F.col("investor_id").isNotNull())
           .groupBy("investor_type", "investor_id")
           .agg(F.count_distinct("company_id").alias("companies")))
    best = top_k(inv, [F.col("companies").desc(), "investor_type", "investor_id"], 10)
    named = best.join(_investor_names(t, best), ["investor_type", "investor_id"], "left")
    return named.select("rank", "investor_type", "investor_id", "name", "companies")


def board_interlocks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """People holding staff roles in two or more companies."""
    t = Tables(spark, tables_dir)
    staff = t["company_staff"].where(F.col("staff_id").isNotNull() & F.col("company_id").isNotNull())
    per = (staff.groupBy("staff_id")
           .agg(F.count_distinct("company_id").alias("companies"), F.count(F.lit(1)).alias("roles"))
           .where(F.col("companies") >= 2))
    human = t["human"].select(F.col("id").alias("staff_id"), "name")
    return per.join(human, "staff_id", "left").select("staff_id", "name", "companies", "roles")


def largest_branch_networks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten parents with the most direct branches among current company rows."""
    t = Tables(spark, tables_dir)
    cur = current_companies(t["company"])
    branches = (cur.where((F.col("parent_id") != 0) & F.col("parent_id").isNotNull())
                .groupBy("parent_id").agg(F.count(F.lit(1)).alias("branches")))
    best = top_k(branches, [F.col("branches").desc(), "parent_id"], 10)
    names = (_names_of(t["company"], best.select(F.col("parent_id").alias("id")))
             .select(F.col("id").alias("parent_id"), "name"))
    return best.join(names, "parent_id", "left").select("rank", "parent_id", "name", "branches")


def duplicate_company_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scrubbed names shared by two or more current companies, with their ids."""
    t = Tables(spark, tables_dir)
    cur = current_companies(t["company"], ["id", "name"]).select("id", T.scrub("name").alias("name"))
    dup = (cur.where(F.col("name").isNotNull())
           .groupBy("name")
           .agg(F.count(F.lit(1)).alias("companies"), F.sort_array(F.collect_list("id")).alias("ids"))
           .where(F.col("companies") >= 2))
    return dup.select(F.md5("name").alias("name_key"), "name", "companies", "ids")


def capital_normalization(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parse every company row's free-text registered capital."""
    t = Tables(spark, tables_dir)
    parsed = normalize_amounts(t["company"].select("id", "reg_capital"), "reg_capital",
                               unit_dictionary(t["lookup_codes"]))
    return parsed.select("id", "reg_capital", "amount", "currency", "status")


def capital_by_currency_province(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Capital totals per province and currency over current company records."""
    t = Tables(spark, tables_dir)
    cur = current_companies(t["company"], ["id", "base", "reg_capital"])
    parsed = normalize_amounts(cur, "reg_capital", unit_dictionary(t["lookup_codes"]))
    parsed = decode_province(parsed.where(F.col("status") == "ok"), "base", t["lookup_codes"])
    return (parsed.groupBy("province", "currency")
            .agg(F.count(F.lit(1)).alias("companies"),
                 F.sum("amount").cast("decimal(38,6)").alias("total_amount"),
                 F.max("amount").alias("max_amount")))


def approx_capital_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate quartiles of parsed registered capital per currency.

    ``percentile_approx`` keeps a bounded sketch per group (accuracy 1/1000 of
    rank), so a currency holding most rows does not gather its values in one task.
    """
    t = Tables(spark, tables_dir)
    parsed = normalize_amounts(t["company"].select("reg_capital"), "reg_capital",
                               unit_dictionary(t["lookup_codes"]))
    ok = parsed.where(F.col("status") == "ok")
    q = F.percentile_approx("amount", [0.25, 0.5, 0.75], 10000)
    out = ok.groupBy("currency").agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
    return out.select("currency", "n",
                      *[F.col("_q")[i].cast("decimal(38,6)").alias(n)
                        for i, n in enumerate(["p25", "p50", "p75"])])


def investor_amount_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per invested company: distinct investors, rows and the exact total amount."""
    t = Tables(spark, tables_dir)
    inv = t["company_investor"].where(F.col("company_id").isNotNull())
    pair = F.when(F.col("investor_id").isNotNull(),
                  F.struct(F.coalesce(F.col("investor_type").cast("string"), F.lit("<null>")),
                           F.col("investor_id")))
    return inv.groupBy("company_id").agg(
        F.count_distinct(pair).alias("investors"),
        F.count(F.lit(1)).alias("rows"),
        F.sum("amount").cast("decimal(38,6)").alias("total_amount"))


def category_code_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quarantine category rows with a bad code or an unknown company.

    Failing rows are written to a quarantine table, the passing rows to the
    clean table; the quarantine is returned.
    """
    t = Tables(spark, tables_dir)
    cat = t["company_category"]
    industry = code_dictionary(t["lookup_codes"], "industry")
    exact = industry.select(F.col("code").alias("_exact"))
    stripped = industry.select(F.regexp_replace("code", "^0+", "").alias("_stripped")).distinct()
    ids = t["company"].where(F.col("id").isNotNull()).select(F.col("id").alias("_cid")).distinct()
    checked = (cat.join(exact, cat.category_code == F.col("_exact"), "left")
               .join(stripped, F.regexp_replace(cat.category_code, "^0+", "") == F.col("_stripped"), "left")
               .join(ids, cat.company_id == F.col("_cid"), "left"))
    reason = (F.when(F.col("category_code").isNull(), F.lit("null_code"))
               .when(F.col("_exact").isNotNull(), F.lit(None).cast("string"))
               .when(F.col("_stripped").isNotNull(), F.lit("leading_zero"))
               .otherwise(F.lit("unknown_code")))
    checked = checked.select(*cat.columns, reason.alias("reason"), F.col("_cid").isNull().alias("orphan"))
    bad = F.col("reason").isNotNull() | F.col("orphan")
    base = work_path(spark, "category_audit")
    checked.withColumn("bad", bad.cast("int")).write.partitionBy("bad").parquet(f"{base}/checked")
    stored = spark.read.parquet(f"{base}/checked")
    stored.where("bad = 0").select(*cat.columns).write.parquet(f"{base}/clean")
    return stored.where("bad = 1").select("company_id", "category_code", "reason", "orphan")


def scrub_company_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The company table with backslashes and quotes deleted from every string column."""
    return T.scrub_table(Tables(spark, tables_dir)["company"])


def company_name_fingerprint(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every company row keyed by the MD5 of its scrubbed name in three forms."""
    company = Tables(spark, tables_dir)["company"]
    return T.fingerprint_keys(company.select("id", "name"), "name")


def company_documents(company: DataFrame) -> DataFrame:
    """``(id, name_key, json)`` for the current row of each company id.

    Strings are scrubbed, timestamps are ISO-8601 UTC text and null columns
    are left out of the JSON object.
    """
    cur = T.scrub_table(current_companies(company))
    return cur.select("id", T.name_key(F.col("name")).alias("name_key"),
                      render(F.struct(*cur.columns)).alias("json"))


def company_documents_json(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each current company as ``(id, name_key, json)``, null fields omitted."""
    use_utc(spark)
    return company_documents(Tables(spark, tables_dir)["company"])


def patch_company_documents(docs: DataFrame, company_schema) -> DataFrame:
    """Add ``updateTimes`` (the document's ``updatetime``) and ``correctCompanyId``
    (its ``id``) to company documents, keeping every other field as it is."""
    from regweave.functions.documents import patch_documents
    out = patch_documents(docs, "json", company_schema,
                          {"updateTimes": F.col("doc.updatetime"), "correctCompanyId": F.col("doc.id")})
    return out.select("id", "json")


def report_year() -> Column:
    """The year of an annual report, null when ``report_year`` does not begin with four digits."""
    year = F.substring("report_year", 1, 4)
    return F.when(year.rlike(r"^\d{4}$"), year.cast("int"))


def report_financials_normalize(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact amounts of four money fields of each annual report, and its year."""
    t = Tables(spark, tables_dir)
    units = unit_dictionary(t["lookup_codes"])
    fields = ["total_assets", "total_sales", "total_profit", "total_tax"]
    df = t["annual_report"].select("id", "company_id", "report_year", *fields)
    for f in fields:
        df = normalize_amounts(df, f, units, prefix=f"{f}_")
    return df.select("id", "company_id", report_year().alias("year"),
                     *[F.when(F.col(f"{f}_status") == "ok", F.col(f"{f}_amount")).alias(f) for f in fields])


def report_shareholder_orphans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flag report shareholders whose report exists; orphans are also written apart."""
    t = Tables(spark, tables_dir)
    sh = t["report_shareholder"]
    reports = t["annual_report"].select(F.col("id").alias("_rid")).distinct()
    flagged = (sh.join(reports, sh.annual_report_id == F.col("_rid"), "left")
               .select("annual_report_id", "investor_name", F.col("_rid").isNotNull().alias("kept")))
    base = work_path(spark, "report_shareholders")
    (flagged.withColumn("part", F.when(F.col("kept"), F.lit("kept")).otherwise(F.lit("orphan")))
     .write.mode("overwrite").partitionBy("part").parquet(base))
    return spark.read.parquet(base).select("annual_report_id", "investor_name", "kept")


def company_activity_union(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Change, staff and investor rows stacked under the company key with a source tag."""
    t = Tables(spark, tables_dir)
    tables = {
        "company_change_info": t["company_change_info"].select(
            "company_id", "id", "change_item", "change_time", "content_after", "content_before", "createTime"),
        "company_staff": t["company_staff"].select("company_id", "staff_id", "staff_type_name"),
        "company_investor": t["company_investor"].select("company_id", "investor_id", "investor_type", "amount"),
    }
    tables = {k: v.where(F.col("company_id").isNotNull()) for k, v in tables.items()}
    return tagged_union(tables, "company_id", {"company_change_info": "change",
                                               "company_staff": "staff",
                                               "company_investor": "investor"})


def required_reports_attach(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Changed companies with at least one annual report, with report ids and years."""
    t = Tables(spark, tables_dir)
    roots = t["company_increment"].where(F.col("id").isNotNull()).select("id").distinct()
    rep = t["annual_report"].where(F.col("company_id").isNotNull())
    rep = rep.join(roots, rep.company_id == roots.id, "left_semi")
    lists = rep.groupBy("company_id").agg(
        F.count(F.lit(1)).alias("reports"),
        F.sort_array(F.collect_list("id")).alias("report_ids"),
        F.transform(F.sort_array(F.collect_list(F.struct(F.col("report_year").alias("y")))),
                    lambda e: e["y"]).alias("years"))
    return roots.join(lists, roots.id == lists.company_id, "inner").select("id", "reports", "report_ids", "years")


def ultimate_parent(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each current company's top parent, depth, broken chains and loops."""
    cur = current_companies(Tables(spark, tables_dir)["company"]).select("id", "parent_id")
    return graph.ultimate_parents(cur)


def ownership_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Connected groups of companies linked by corporate shareholdings or parent links."""
    t = Tables(spark, tables_dir)
    cur = current_companies(t["company"]).select("id", "parent_id")
    nodes = cur.select("id")
    inv = (t["company_investor"].where(F.col("investor_type") == COMPANY_INVESTOR)
           .select(F.col("company_id").alias("u"), F.col("investor_id").alias("v")))
    par = cur.select(F.col("id").alias("u"), F.col("parent_id").alias("v"))
    edges = inv.unionByName(par).where(F.col("u").isNotNull() & F.col("v").isNotNull())
    n1 = nodes.select(F.col("id").alias("_n1"))
    n2 = nodes.select(F.col("id").alias("_n2"))
    edges = (edges.join(n1, F.col("u") == F.col("_n1"), "left_semi")
             .join(n2, F.col("v") == F.col("_n2"), "left_semi"))
    return graph.connected_groups(nodes, edges)


def sample_companies(spark: SparkSession, tables_dir: str, fraction: float = 0.3,
                     seed: int = 42) -> DataFrame:
    """Seeded Bernoulli sample of company rows, independent of partitioning."""
    company = Tables(spark, tables_dir)["company"]
    return sample_rows(company, fraction, seed)


def partition_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each person's name tagged with the 1-based number of its partition."""
    human = Tables(spark, tables_dir)["human"]
    return label_partitions(human, "name").select("id", "label")


def partition_score_lookup(spark: SparkSession, tables_dir: str, max_chars: int = 10_000_000) -> DataFrame:
    """Industry label per category row, looked up by user code that loads the
    dictionary once per partition.

    The dictionary travels to the executors as a broadcast variable; each partition builds its
    lookup map once and then maps every Arrow batch of its rows.  A dictionary of more than
    ``max_chars`` characters is joined instead, with the same result.
    """
    t = Tables(spark, tables_dir)
    dictionary = code_dictionary(t["lookup_codes"], "industry")
    size = dictionary.agg(F.sum(F.length("code") + F.coalesce(F.length("label"), F.lit(0)))).first()[0] or 0
    if size > max_chars:
        labels = dictionary.select(F.col("code").alias("category_code"), "label")
        return t["company_category"].select("company_id", "category_code").join(labels, "category_code", "left").select("company_id", "category_code", "label")
    pairs = {r["code"]: r["label"] for r in dictionary.collect()}
    shipped = spark.sparkContext.broadcast(pairs)

    def lookup(batches):
        table = dict(shipped.value)
        for pdf in batches:
            codes = pdf["category_code"]
            pdf["label"] = codes.map(lambda c: table.get(c) if c is not None else None)
            yield pdf

    schema = "company_id bigint, category_code string, label string"
    return map_partitions(t["company_category"].select("company_id", "category_code"), lookup, schema)


def province_industry_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every pairing of a province with an industry: a product of two dictionaries."""
    lookup = Tables(spark, tables_dir)["lookup_codes"]
    prov = lookup.where(F.col("dict") == "province").select(
        F.col("code").alias("province_code"), F.col("label").alias("province"))
    ind = lookup.where(F.col("dict") == "industry").select(
        F.col("code").alias("industry_code"), F.col("label").alias("industry"))
    return cross_pairs(prov, ind).select("province_code", "province", "industry_code", "industry")


def distinct_row_count(spark: SparkSession, tables_dir: str, table: str = "company_staff") -> DataFrame:
    """Total and distinct whole rows of a table."""
    return count_distinct_rows(Tables(spark, tables_dir)[table])


def stage_line_count(spark: SparkSession, tables_dir: str, table: str = "company_change_info",
                     key: str = "company_id") -> DataFrame:
    """Records of a stage and its number of key groups."""
    return count_rows(Tables(spark, tables_dir)[table], key)


def observed_investment_total(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the investor table and total its amounts in the same pass."""
    inv = Tables(spark, tables_dir)["company_investor"]
    watched, obs = observed_totals(inv, "investment_total",
                                   rows_written=F.count(F.lit(1)),
                                   total_amount=F.sum("amount"))
    watched.write.mode("overwrite").parquet(work_path(spark, "company_investor_copy"))
    got = obs.get
    return spark.createDataFrame(
        [(int(got["rows_written"]), got["total_amount"])],
        "rows_written bigint, total_amount decimal(38,6)")


def capital_extract_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write every company's ``(id,raw capital)`` as text lines; return the lines read back."""
    from regweave.sources.text import row_text_export
    path = work_path(spark, "capital_extract")
    row_text_export(Tables(spark, tables_dir)["company"], path, style="()", columns=["id", "reg_capital"])
    return spark.read.text(path).select(F.col("value").alias("line"))


def table_text_dump(spark: SparkSession, tables_dir: str, table: str = "company_category") -> DataFrame:
    """Write a whole table as ``[a,b,...]`` text lines; return the lines read back."""
    from regweave.sources.text import row_text_export
    path = work_path(spark, f"{table}_dump")
    row_text_export(Tables(spark, tables_dir)[table], path, style="[]")
    return spark.read.text(path).select(F.col("value").alias("line"))


def dated_stage_snapshot(spark: SparkSession, tables_dir: str, run_date=None,
                         base: str | None = None) -> DataFrame:
    """Store the change table as stage ``change`` of a run date and read that date back."""
    from regweave.sources.storage import dated_snapshot, default_run_date, read_snapshot
    day = run_date or default_run_date(spark)
    folder = base or work_path(spark, "snapshots")
    dated_snapshot(Tables(spark, tables_dir)["company_change_info"], folder, "change", day)
    return read_snapshot(spark, folder, "change", day)


def database_company_scan(spark: SparkSession, url: str, table: str = "company",
                          partitions: int = 4, view: str = "company", **jdbc_options) -> DataFrame:
    """Read the company table from a database over ``partitions`` connections split
    by id ranges, and register it as a temporary view."""
    from regweave.sources.jdbc import jdbc_scan
    df = jdbc_scan(spark, url, table, partition_column="id", num_partitions=partitions,
                   **jdbc_options)
    df = df.select(*[F.col(c).alias(c.lower()) for c in df.columns])
    df.createOrReplaceTempView(view)
    return df


def company_id_export(spark: SparkSession, url: str, table: str, path: str,
                      **jdbc_options) -> DataFrame:
    """Write ``[id]`` lines for every company row that is not a sole proprietor (rows
    with an unknown type are left out too), reading the table from a database; the
    type filter runs in the database.  Returns the lines read back."""
    from regweave.sources.text import row_text_export
    df = database_company_scan(spark, url, table, view=f"{table}_export", **jdbc_options)
    kept = df.where(F.col("company_org_type") != SOLE_PROPRIETOR)
    row_text_export(kept, path, style="[]", columns=["id"])
    return spark.read.text(path).select(F.col("value").alias("line"))
