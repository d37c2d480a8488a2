"""The registry build on made-up tables and on the test tables."""

import datetime as dt
import json
import os
import shutil
import tempfile

import pytest
from pyspark.sql import functions as F

from regweave.plans import registry as R
from regweave.sources.tables import Tables

T0 = dt.datetime(2026, 3, 2, 10, 0)
T1 = dt.datetime(2026, 3, 1, 10, 0)
COMPANY = ("id bigint, name string, base string, actual_capital string, approved_time timestamp, "
           "business_scope string, company_org_type string, company_type int, flag int, from_time timestamp, "
           "to_time timestamp, legal_person_id bigint, legal_person_name string, legal_person_type int, "
           "org_number string, reg_capital string, reg_institute string, reg_location string, reg_number string, "
           "reg_status string, source_flag string, updatetime timestamp, property1 string, parent_id bigint")


def company_row(i, name, parent=0, org="有限责任公司", updated=T0, capital="500万元人民币"):
    return (i, name, "bj", None, None, None, org, 1, 0, dt.datetime(2010, 1, 2), None, None, None, 1,
            None, capital, None, None, f"R{i}", "存续", None, updated, f"C{i}", parent)


def doc(out, i):
    return json.loads(out[i]["json"])


@pytest.mark.parametrize("which", ["sf", "odd"])
def test_cut_children_equal_uncut(spark, request, which):
    folder = request.getfixturevalue(which)
    roots = R.incremental_roots(Tables(spark, folder))
    cut = R.documents_plan(R.RegistrySources(spark, folder, roots, cut=True), "final")
    whole = R.documents_plan(R.RegistrySources(spark, folder, roots, cut=False), "final")
    render = lambda d: {r[0]: r[1] for r in d.select("id", F.to_json(F.struct(*d.columns))).collect()}
    a, b = render(cut), render(whole)
    assert a == b and len(a) == roots.count()
