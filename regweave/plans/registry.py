"""The company-registry build: one nested JSON document per company.

A document holds the company's own (scrubbed, renamed) fields, its parsed
registered capital and category, and one sorted list per related table:
change history, staff, shareholders, branches, compliance records (equity
pledges, and abnormal listings, inspections and penalties when those tables
exist), annual reports with their details, and mortgages when present.
Finally it gains industry, term, aliases and a key: the MD5 of its name.

Two ways to run it:

* ``RegistryBuild`` runs the daily incremental build as dated stages
  ``main → change → staff → inverstor → branch → mainall → mainreport → final
  → distinct`` under ``base/yyyyMMdd/<stage>``.  Each stage is stored as
  ``key~|~json`` text lines and read back by the next stage, so a stopped
  run resumes at the first stage without a completed output, and rerunning a
  date replaces only that date's stages.  Child tables are cut to the
  changed companies with a semi join before they are grouped.
* ``full_documents`` builds every document in one lazy plan from the tables
  to the sink, with no stage files, for a complete reload.

Each child table is aggregated by its foreign key before it meets the
documents, so documents are joined with one pre-built list per table and
never multiplied.  Strings are scrubbed (backslashes and quotes deleted).
"""

from __future__ import annotations

import datetime as dt
import hashlib
import time
import uuid
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from regweave.functions import text as T
from regweave.functions.documents import parse, render
from regweave.functions.money import normalize_amounts, unit_dictionary
from regweave.operators.dedup import latest_per_key, merge_roles, one_per_key
from regweave.operators.lookup import code_dictionary, decode_codes
from regweave.operators.nest import (attach_branches, attach_first, attach_lists, attach_many,
                                     collect_children, nest_hierarchy, sorted_list)
from regweave.operators.relational import left_enrich, polymorphic_join
from regweave.session import shared_dir, stored, use_utc
from regweave.sources.storage import completed, default_run_date, files_fingerprint, latest_record, publish_record, stage_path
from regweave.sources.tables import Tables, open_tables

SOLE_PROPRIETOR = "个体户"
PERSON_LABEL = "自然人股东"      # shareholder who is a person
CORPORATE_LABEL = "非自然人股东"  # shareholder that is an organisation
TERM_JOIN = "至"                  # "to", between the start and end of the business term

# Company table column -> document field.
COMPANY_FIELDS = {
    "id": "id", "name": "name", "base": "base", "actual_capital": "actualCapital",
    "approved_time": "approvedTime", "business_scope": "businessScope",
    "company_org_type": "companyOrgType", "company_type": "companyType", "flag": "flag",
    "from_time": "fromTime", "to_time": "toTime", "legal_person_id": "legalPersonId",
    "legal_person_name": "legalPersonName", "legal_person_type": "type",
    "org_number": "orgNumber", "reg_capital": "regCapital", "reg_institute": "regInstitute",
    "reg_location": "regLocation", "reg_number": "regNumber", "reg_status": "regStatus",
    "source_flag": "sourceFlag", "updatetime": "updatetime", "property1": "creditCode",
    "parent_id": "parent_id",
}

# Fields the final stage adds as empty strings.
PLACEHOLDERS = ["companyUrl", "illegalList", "investList", "keyword", "percentileScore", "categoryScore"]

STAGES = ["main", "change", "staff", "inverstor", "branch", "mainall", "mainreport", "final", "distinct"]


def _renamed(df: DataFrame, fields: dict[str, str], tablename: str | None = None) -> list[Column]:
    """Scrubbed, renamed columns for a list element (plus the ``tablename`` tag).

    Columns a table does not have are left out of its elements.
    """
    types = dict(df.dtypes)
    cols = [(T.scrub(F.col(src)) if types[src] == "string" else F.col(src)).alias(dst)
            for src, dst in fields.items() if src in types]
    if tablename:
        cols.append(F.lit(tablename).alias("tablename"))
    return cols


@dataclass
class ChildList:
    """A related table nested as one sorted list per company."""

    table: str
    fk: str
    fields: dict[str, str]
    name: str
    sort_keys: list[str]
    tablename: str | None = None
    province_from: str | None = None
    extra_sort: list[str] = field(default_factory=list)


# Child tables, the fields their list elements carry, and the list order.
CHANGES = ChildList(
    "company_change_info", "company_id",
    {"id": "id", "company_id": "companyId", "change_item": "changeItem", "change_time": "changeTime",
     "content_after": "contentAfter", "content_before": "contentBefore", "createTime": "createTime"},
    "comChanInfoList",
    ["id", "changeTime", "changeItem", "contentBefore", "contentAfter", "createTime"])

COMPLIANCE = [
    ChildList("company_abnormal_info", "company_id",
              {"id": "id", "company_id": "company_id", "createTime": "createtime", "put_date": "putDate",
               "put_department": "putDepartment", "put_reason": "putReason", "remove_date": "removeDate",
               "remove_department": "removeDepartment", "remove_reason": "removeReason"},
              "comAbnoInfoList", ["id", "putDate", "putDepartment", "putReason", "removeDate",
                                  "removeDepartment", "removeReason", "createtime"],
              tablename="company_abnormal_info"),
    ChildList("company_check_info", "company_id",
              {"company_id": "company_id", "check_org": "checkOrg", "check_type": "checkType",
               "check_date": "checkDate", "check_result": "checkResult"},
              "checkList", ["checkDate", "checkOrg", "checkType", "checkResult"],
              tablename="company_check_info"),
    ChildList("company_equity_info", "company_id",
              {"company_id": "company_id", "base": "base", "certif_number_l": "certifNumber",
               "certif_number_r": "certifNumberR", "equity_amount": "equityAmount", "pledgee": "pledgee",
               "pledgor": "pledgor", "reg_date": "regDate", "reg_number": "regNumber", "state": "state"},
              "equityList", ["regDate", "regNumber", "certifNumber", "certifNumberR", "equityAmount",
                             "pledgee", "pledgor", "state", "base"],
              tablename="company_equity_info", province_from="base"),
    ChildList("company_punishment_info", "company_id",
              {"company_id": "company_id", "base": "base", "content": "content",
               "department_name": "departmentName", "name": "name", "punish_number": "punishNumber",
               "type": "type"},
              "punishList", ["punishNumber", "name", "type", "departmentName", "content", "base"],
              tablename="company_punishment_info", province_from="base"),
]

REPORT_FIELDS = {
    "id": "id", "company_id": "company_id", "company_name": "companyName", "credit_code": "creditCode",
    "email": "email", "employee_num": "employeeNum", "manage_state": "manageState",
    "operator_name": "operatorName", "phone_number": "phoneNumber", "postal_address": "postalAddress",
    "postcode": "postcode", "prime_bus_profit": "primeBusProfit", "reg_number": "regNumber",
    "report_year": "reportYear", "retained_profit": "retainedProfit", "total_assets": "totalAssets",
    "total_equity": "totalEquity", "total_liability": "totalLiability", "total_profit": "totalProfit",
    "total_sales": "totalSales", "total_tax": "totalTax",
}

# Details of an annual report, nested under the report; keyed by the report id.
REPORT_DETAILS = [
    ChildList("report_change_record", "annualreport_id",
              {"annualreport_id": "annualreport_id", "change_item": "changeItem", "change_time": "changeTime",
               "content_after": "contentAfter", "content_before": "contentBefore"},
              "changeRecordList", ["changeTime", "changeItem", "contentBefore", "contentAfter"],
              tablename="report_change_record"),
    ChildList("report_equity_change_info", "annualreport_id",
              {"annualreport_id": "annualreport_id", "change_time": "changeTime",
               "investor_name": "investorName", "ratio_after": "ratioAfter", "ratio_before": "ratioBefore"},
              "equityChangeInfoList", ["changeTime", "investorName", "ratioBefore", "ratioAfter"],
              tablename="report_equity_change_info"),
    ChildList("report_outbound_investment", "annual_report_id",
              {"annual_report_id": "annual_report_id", "credit_code": "creditCode",
               "outcompany_name": "outcompanyName", "reg_num": "regNum"},
              "outboundInvestmentList", ["outcompanyName", "creditCode", "regNum"],
              tablename="report_outbound_investment"),
    ChildList("report_out_guarantee_info", "annualreport_id",
              {"annualreport_id": "annualreport_id", "creditor": "creditor",
               "credito_amount": "credito_amount", "credito_term": "creditoTerm",
               "credito_type": "creditoType", "guarantee_scope": "guaranteeScope",
               "guarantee_term": "guaranteeTerm", "guarantee_way": "guaranteeWay", "obligor": "obligor"},
              "outGuaranteeInfoList", ["creditor", "obligor", "credito_amount", "creditoTerm", "creditoType",
                                       "guaranteeScope", "guaranteeTerm", "guaranteeWay"],
              tablename="report_out_guarantee_info"),
    ChildList("report_shareholder", "annual_report_id",
              {"annual_report_id": "annual_report_id", "investor_name": "investorName",
               "paid_amount": "paidAmount", "paid_time": "paidTime", "paid_type": "paidType",
               "subscribe_amount": "subscribeAmount", "subscribe_time": "subscribeTime",
               "subscribe_type": "subscribeType"},
              "shareholderList", ["investorName", "paidAmount", "paidTime", "paidType", "subscribeAmount",
                                  "subscribeTime", "subscribeType"],
              tablename="report_shareholder"),
    ChildList("report_webinfo", "annualreport_id",
              {"annualreport_id": "annualreport_id", "web_type": "webType", "name": "name",
               "website": "website"},
              "webInfoList", ["webType", "name", "website"], tablename="report_webinfo"),
]

MORTGAGE_FIELDS = {
    "id": "id", "company_id": "company_id", "amount": "amount", "base": "base",
    "overview_term": "overviewTerm", "publish_date": "publishDate", "reg_date": "regDate",
    "reg_department": "regDepartment", "reg_num": "regNum", "remark": "remark", "scope": "scope",
    "status": "status", "type": "type",
}

MORTGAGE_DETAILS = [
    ChildList("mortgage_change_info", "mortgage_id",
              {"mortgage_id": "mortgage_id", "change_content": "changeContent", "change_date": "changeDate"},
              "mchangelist", ["changeDate", "changeContent"], tablename="mortgage_change_info"),
    ChildList("mortgage_pawn_info", "mortgage_id",
              {"mortgage_id": "mortgage_id", "detail": "detail", "ownership": "ownership",
               "pawn_name": "pawnName"},
              "mpawnlist", ["pawnName", "ownership", "detail"], tablename="mortgage_pawn_info"),
    ChildList("mortgage_people_info", "mortgage_id",
              {"mortgage_id": "mortgage_id", "license_num": "licenseNum", "license_type": "liceseType",
               "people_name": "peopleName"},
              "mpeoplelist", ["peopleName", "liceseType", "licenseNum"], tablename="mortgage_people_info"),
]


# Every table that the build reads.
INPUT_TABLES = ["company", "company_increment", "company_category", "company_staff", "human", "company_investor",
                "annual_report", "company_mortgage_info", "lookup_codes",
                *[spec.table for spec in [CHANGES, *COMPLIANCE, *REPORT_DETAILS, *MORTGAGE_DETAILS]]]


class RegistrySources:
    """The registry tables of a folder or database, the root companies and the cut of child tables.

    ``roots`` are the companies that get a document.  With ``cut`` every child
    table is reduced to rows of root companies (a semi join) before grouping.
    """

    def __init__(self, spark: SparkSession, tables_dir: str | Tables, roots: DataFrame, cut: bool):
        self.spark = spark
        self.t = open_tables(spark, tables_dir)
        self.roots = roots
        self.cut = cut
        self._root_ids = roots.select(F.col("id").alias("_root_id"))

    def table(self, name: str) -> DataFrame | None:
        return self.t.get(name)

    def for_roots(self, df: DataFrame, fk: str) -> DataFrame:
        """Rows whose ``fk`` is a root id (all non-null rows when not cutting)."""
        df = df.where(F.col(fk).isNotNull())
        if not self.cut:
            return df
        return df.join(self._root_ids, F.col(fk) == F.col("_root_id"), "left_semi")

    @property
    def lookup(self) -> DataFrame:
        return self.t["lookup_codes"]

    def current_companies(self, ids: DataFrame, columns: list[str]) -> DataFrame:
        """The latest version of the companies in ``ids`` (one column ``id``); others are cut before the ranking."""
        wanted = self.t["company"].join(ids, "id", "left_semi").select(*self.t["company"].columns)
        return latest_per_key(wanted, "id", "updatetime", columns=columns)


def incremental_roots(t: Tables) -> DataFrame:
    """Changed companies: one row per non-null id of the increment (rows per id are copies)."""
    return one_per_key(t["company_increment"], "id")


def full_roots(t: Tables) -> DataFrame:
    """All current companies except sole proprietors and companies of unknown type."""
    cur = latest_per_key(t["company"], "id", "updatetime")
    return cur.where(F.col("company_org_type").isNotNull() & (F.col("company_org_type") != SOLE_PROPRIETOR))


# ---------------------------------------------------------------- list builders

def child_lists(src: RegistrySources, spec: ChildList, df: DataFrame | None = None,
                cut: bool = True) -> DataFrame | None:
    """``(fk, list)`` for one child table, or None when the table is absent."""
    df = df if df is not None else src.table(spec.table)
    if df is None:
        return None
    if cut:
        df = src.for_roots(df, spec.fk)
    else:
        df = df.where(F.col(spec.fk).isNotNull())
    cols = _renamed(df, spec.fields, spec.tablename)
    rows = df.select(F.col(spec.fk).alias("_fk"), *cols)
    if spec.province_from:
        rows = decode_codes(rows, spec.province_from, code_dictionary(src.lookup, "province"),
                            "province", upper=True, on_null="", on_miss=None)
    names = [c for c in rows.columns if c != "_fk"]
    element = F.struct(*[F.col(c) for c in names])
    keys = [c for c in spec.sort_keys if c in names] + [c for c in names if c not in spec.sort_keys]
    return collect_children(rows, "_fk", element, keys, spec.name)


def base_documents(src: RegistrySources) -> DataFrame:
    """Stage ``main``: root fields renamed and scrubbed, parsed capital, one category code."""
    roots = T.scrub_table(src.roots)
    docs = roots.select(*[F.col(a).alias(b) for a, b in COMPANY_FIELDS.items()])
    docs = normalize_amounts(docs, "regCapital", unit_dictionary(src.lookup), prefix="_cap_")
    docs = (docs.withColumn("registeredCapital", F.col("_cap_amount"))
                .withColumn("currency", F.col("_cap_currency"))
                .drop("_cap_amount", "_cap_currency", "_cap_status"))
    cats = src.for_roots(src.table("company_category"), "company_id")
    return attach_first(docs, cats, "id", "company_id", "category_code", "category_code")


def change_lists(src: RegistrySources) -> DataFrame | None:
    return child_lists(src, CHANGES)


def staff_lists(src: RegistrySources) -> DataFrame | None:
    """One element per person of a company with the person's roles merged.

    Staff rows are left-joined to ``human``; staff without a person row all
    share the null identity and collapse into one element.
    """
    staff = src.table("company_staff")
    human = src.table("human")
    if staff is None or human is None:
        return None
    st = src.for_roots(staff, "company_id").select(
        "company_id", "staff_id", T.scrub("staff_type_name").alias("role"))
    joined = left_enrich(st, human, "staff_id", "id",
                         {"h_id": F.col("id"), "h_name": T.scrub("name"), "h_type": F.col("type")})
    people = merge_roles(joined, ["company_id", "h_id", "h_name", "h_type"], "role")
    element = F.struct(F.col("h_id").alias("id"), F.col("h_name").alias("name"),
                       F.col("h_type").alias("type"), F.col("typeJoin"),
                       F.col("company_id"), F.lit("company_staff").alias("tablename"))
    return collect_children(people, "company_id", element, ["id", "name", "type", "typeJoin"], "staffListAll")


def investor_lists(src: RegistrySources) -> DataFrame | None:
    """Shareholders: persons resolved against ``human``, organisations against the
    current row of the full company table; other investor types are dropped."""
    inv = src.table("company_investor")
    if inv is None:
        return None
    inv = src.for_roots(inv, "company_id").select("company_id", "investor_id", "investor_type", "amount")
    firms = src.current_companies(inv.where("investor_type = 2").select(F.col("investor_id").alias("id")),
                                  ["id", "name", "base", "reg_status", "legal_person_name"])
    rows = polymorphic_join(
        inv, "investor_type", "investor_id",
        {1: (src.table("human"), "id", {"id": F.col("id"), "name": T.scrub("name")}),
         2: (firms, "id", {"id": F.col("id"), "name": T.scrub("name"), "base": T.scrub("base"),
                           "regStatus": T.scrub("reg_status"),
                           "legalPersonName": T.scrub("legal_person_name")})},
        labels={1: PERSON_LABEL, 2: CORPORATE_LABEL})
    element = F.struct("company_id", "amount", "id", "name", "base", "regStatus", "legalPersonName",
                       "type", F.lit("company_investor").alias("tablename"))
    keys = ["type", "id", "name", "amount", "base", "regStatus", "legalPersonName"]
    return collect_children(rows, "company_id", element, keys, "investorListAll")


def branch_documents(src: RegistrySources, docs: DataFrame) -> DataFrame:
    """Attach direct branches: every row of the full company table whose parent is
    a root (one hop; each stored version of a branch counts)."""
    rows = src.for_roots(src.table("company"), "parent_id")
    element = F.struct(T.scrub("name").alias("childname"), T.scrub("reg_number").alias("regNumber"),
                       T.scrub("reg_status").alias("regStatus"),
                       T.scrub("legal_person_name").alias("legalPersonName"),
                       F.col("parent_id"), F.lit("company_branch").alias("tablename"))
    keys = ["childname", "regNumber", "regStatus", "legalPersonName"]
    return attach_branches(docs, rows, "id", "parent_id", element, keys, "branchList")


def _nested_under(src: RegistrySources, header: DataFrame, header_key: str, owner: str,
                  header_struct: Column | None, header_cols: list[Column], details: list[ChildList],
                  name: str, sort_keys: list[str]) -> DataFrame:
    """Nest detail lists under header rows, then the headers under their owner company.

    Detail rows whose header does not exist are dropped by the join; headers
    without an owner are dropped; a detail table that is absent gives empty lists.  ``header_struct`` wraps the header fields in
    one field (as ``baseInfo``); otherwise the fields are inlined.
    """
    lists = []
    for spec in details:
        d = src.table(spec.table)
        if d is None:
            lists.append((header.sparkSession.createDataFrame([], f"_fk bigint, {spec.name} array<string>"), "_fk", spec.name))
            continue
        if src.cut:
            d = d.join(header.select(F.col(header_key).alias("_hk")),
                       F.col(spec.fk) == F.col("_hk"), "left_semi")
        lists.append((child_lists(src, spec, d, cut=False), "_fk", spec.name))
    part = [header_struct] if header_struct is not None else header_cols
    return nest_hierarchy(header, header_key, owner, part, lists, name, sort_keys)


def report_lists(src: RegistrySources) -> DataFrame | None:
    """Annual reports of each company: ``baseInfo`` plus the report's detail lists."""
    rep = src.table("annual_report")
    if rep is None:
        return None
    rep = src.for_roots(rep, "company_id")
    base_cols = _renamed(rep, REPORT_FIELDS, "annual_report")
    header = rep.select(F.col("id").alias("_rid"), F.col("company_id").alias("_owner"),
                        F.struct(*base_cols).alias("baseInfo"))
    return _nested_under(src, header, "_rid", "_owner", F.col("baseInfo"), [], REPORT_DETAILS,
                         "annualReportList", ["baseInfo.id", "baseInfo.reportYear"])


def mortgage_lists(src: RegistrySources) -> DataFrame | None:
    """Mortgages of each company with decoded province and their three detail lists."""
    mort = src.table("company_mortgage_info")
    if mort is None:
        return None
    mort = src.for_roots(mort, "company_id")
    fields = _renamed(mort, MORTGAGE_FIELDS, "company_mortgage_info")
    header = mort.select(F.col("id").alias("_mid"), F.col("company_id").alias("_owner"), *fields)
    header = decode_codes(header, "base", code_dictionary(src.lookup, "province"), "province",
                          upper=True, on_null="", on_miss=None)
    cols = [F.col(c) for c in header.columns if not c.startswith("_")]
    return _nested_under(src, header, "_mid", "_owner", None, cols, MORTGAGE_DETAILS,
                         "mortgageList", ["id", "regNum"])


def finalize(docs: DataFrame, lookup: DataFrame) -> DataFrame:
    """Add industry, term, aliases and placeholders, and the name key."""
    day = "yyyy-MM-dd"
    docs = docs.withColumn("category_code", F.coalesce(F.col("category_code"), F.lit("")))
    docs = decode_codes(docs, "category_code", code_dictionary(lookup, "industry"), "industry",
                        on_null="", on_miss="")
    return docs.select(
        "*",
        F.concat(F.coalesce(F.date_format("fromTime", day), F.lit("")), F.lit(TERM_JOIN),
                 F.coalesce(F.date_format("toTime", day), F.lit(""))).alias("term"),
        F.col("updatetime").alias("updateTimes"),
        F.col("id").alias("correctCompanyId"),
        *[F.lit("").alias(p) for p in PLACEHOLDERS],
        T.name_key(F.col("name")).alias("nameKey"))


def distinct_by_name(docs: DataFrame) -> DataFrame:
    """One document per name key: latest ``updatetime`` (nulls lose), then lowest id."""
    from regweave.operators.dedup import dedup_by_key
    return dedup_by_key(docs, "nameKey", [F.col("updatetime").desc_nulls_last(), F.col("id").asc()])


# ---------------------------------------------------------------- stage plan

def _add(docs: DataFrame, lists: DataFrame | None, name: str | None = None) -> DataFrame:
    """Attach ``(fk, list)`` rows to the documents; companies without rows get ``[]``.

    When the child table is absent (``lists`` is None) every document gets an
    empty ``name`` list, so documents keep one shape whichever tables a load has.
    """
    if lists is None:
        if name is None or name in docs.columns:
            return docs
        return docs.withColumn(name, F.array().cast("array<string>"))
    fk, name = lists.columns[0], lists.columns[1]
    return attach_lists(docs, "id", lists, fk, name)


def build_stage(src: RegistrySources, stage: str, prev: DataFrame | None) -> DataFrame:
    """The documents of ``stage`` given those of the previous stage."""
    if stage == "main":
        return base_documents(src)
    if stage == "change":
        return _add(prev, change_lists(src), CHANGES.name)
    if stage == "staff":
        return _add(prev, staff_lists(src), "staffListAll")
    if stage == "inverstor":
        return _add(prev, investor_lists(src), "investorListAll")
    if stage == "branch":
        return branch_documents(src, prev)
    if stage == "mainall":
        present = [(child_lists(src, spec), spec) for spec in COMPLIANCE]
        docs = attach_many(prev, "id", [(x, x.columns[0], spec.name) for x, spec in present if x is not None])
        for x, spec in present:
            if x is None:
                docs = _add(docs, None, spec.name)
        return docs
    if stage == "mainreport":
        return _add(prev, report_lists(src), "annualReportList")
    if stage == "final":
        return finalize(_add(prev, mortgage_lists(src), "mortgageList"), src.lookup)
    if stage == "distinct":
        return distinct_by_name(prev)
    raise ValueError(f"unknown stage {stage}")


def documents_plan(src: RegistrySources, upto: str = "final") -> DataFrame:
    """All stages up to ``upto`` as one lazy plan, without stage files."""
    docs = None
    for stage in STAGES[: STAGES.index(upto) + 1]:
        docs = build_stage(src, stage, docs)
    return docs


def stage_key(stage: str) -> str:
    """The document field that keys a stage's lines."""
    return "nameKey" if stage in ("final", "distinct") else "id"


# ---------------------------------------------------------------- jobs


def _rendered(docs: DataFrame) -> DataFrame:
    return docs.select("id", F.col("nameKey").alias("name"), render(F.struct(*docs.columns)).alias("json"))


def _full_documents(spark: SparkSession, tables_dir: str | Tables) -> DataFrame:
    use_utc(spark)
    t = open_tables(spark, tables_dir)
    return _rendered(documents_plan(RegistrySources(spark, t, full_roots(t), cut=False), "final"))


def full_documents(spark: SparkSession, tables_dir: str | Tables) -> DataFrame:
    """Every non-sole-proprietor company's document as ``(name, json)`` in one lazy plan.

    ``name`` is the name key; several companies may share it (no name dedup).
    """
    return _full_documents(spark, tables_dir).drop("id")


def named_documents(tables: Tables) -> DataFrame:
    """``(id, name, json)``: one document per name key of the companies in ``tables``, one row per id.

    Which document a name keeps depends on three columns only, so the documents are not sorted by name themselves.
    """
    use_utc(tables.spark)
    src = RegistrySources(tables.spark, tables, tables["company"], cut=False)
    names = tables["company"].select("id", "updatetime", T.name_key("name").alias("nameKey"))
    return _rendered(documents_plan(src, "final").join(distinct_by_name(names).select("id"), "id", "left_semi"))


# In-process database used when no connection is supplied (embedded, no server).
DEFAULT_DOCUMENT_DB = "jdbc:derby:memory:regweave_documents;create=true"


# Lists of a document that the round trip counts the elements of.
COUNTED_LISTS = ["comChanInfoList", "staffListAll", "investorListAll", "branchList", "equityList", "annualReportList"]


def compare_stored(built: DataFrame, found: DataFrame) -> DataFrame:
    """Whether each document of ``built`` ``(id, name, json)`` is in ``found`` ``(name, json)`` unchanged.

    Companies may share a name, so stored rows are known by the id in their
    document.  Returns ``(id, name, json, elements, same)`` with the stored values, null
    for a row that is missing or whose id can't be read.
    """
    lists = F.from_json("json", ", ".join(f"{name} array<string>" for name in COUNTED_LISTS))
    elements = sum((F.coalesce(F.array_size(lists[name]), F.lit(0)) for name in COUNTED_LISTS), F.lit(0)).cast("long")
    stored_id = F.get_json_object("json", "$.id").try_cast("long")
    rows = found.groupBy(stored_id.alias("id")).agg(F.min(F.struct("name", "json")).alias("row")).select("id", "row.*")
    wanted = built.select("id", F.col("name").alias("_name"), F.col("json").alias("_json"))
    same = F.coalesce((F.col("name") == F.col("_name")) & (F.col("json") == F.col("_json")), F.lit(False))
    return wanted.join(rows, "id", "left").select("id", "name", "json", elements.alias("elements"), same.alias("same"))
