"""Physical plans keep their scale properties.

Page text is never shuffled: no exchange carries the decoded record, the page
payload, the main text or the cleaned text, only narrow capture rows and
compressed archive bytes.  Pattern filters and the stored-URL anti-join run
before the fetch, once, on index rows.
"""

import pytest
from pyspark.sql import functions as F

from pampa import jobs
from pampa.jobs.tables import catalog, corpus_lines, table
from pampa.operators import outcomes
from pampa.plans.corpus_build import clean_outcomes, raw_corpus
from pampa.sources.archive import range_fetch
from tests.conftest import data_dir

TEXT_COLUMNS = {"record", "payload", "main", "_clean", "text", "html", "content"}


def _initial_plan(df):
    plan = df._jdf.queryExecution().executedPlan()
    if plan.getClass().getSimpleName() == "AdaptiveSparkPlanExec":
        plan = plan.initialPlan()
    return plan


def _nodes(plan):
    out, stack = [], [plan]
    while stack:
        node = stack.pop()
        out.append(node)
        children = node.children()
        stack.extend(children.apply(i) for i in range(children.size()))
    return out


def _names(node):
    attrs = node.output()
    return {attrs.apply(i).name() for i in range(attrs.size())}


def _below(node, kinds):
    return [n for n in _nodes(node) if n.getClass().getSimpleName() in kinds]


def _plans(spark):
    base = data_dir("sf0.001")
    idx, cat = table(spark, base, "capture_index"), catalog(spark, base)
    members, lines = table(spark, base, "archive_members"), corpus_lines(spark, base)
    return {
        "capture_outcomes": jobs.capture_outcomes(spark, base),
        "raw_corpus": raw_corpus(idx, cat, members, lines, "*.ar"),
        "clean_outcomes": clean_outcomes(idx, cat, members, lines, "*.ar", 2),
    }


@pytest.mark.parametrize("name", ["capture_outcomes", "raw_corpus", "clean_outcomes"])
def test_no_text_crosses_an_exchange(spark, name):
    plan = _initial_plan(_plans(spark)[name])
    exchanges = _below(plan, {"ShuffleExchangeExec", "BroadcastExchangeExec"})
    assert exchanges
    for ex in exchanges:
        assert not (_names(ex) & TEXT_COLUMNS), (name, sorted(_names(ex)))


@pytest.mark.parametrize("build", [raw_corpus, clean_outcomes])
def test_only_pending_captures_are_fetched(spark, monkeypatch, build):
    base = data_dir("sf0.001")
    asked = []

    def fetch(requests, *rest):
        asked.append(requests)
        return range_fetch(requests, *rest)

    monkeypatch.setattr(outcomes, "range_fetch", fetch)
    build(table(spark, base, "capture_index"), catalog(spark, base), table(spark, base, "archive_members"),
          corpus_lines(spark, base), "*.ar")
    (requests,) = asked
    pending = jobs.skip_stored(spark, base).join(catalog(spark, base), "crawl_id", "left_semi")
    assert sorted((r.crawl_id, r.seq) for r in requests.collect()) == sorted((r.crawl_id, r.seq) for r in pending.collect())
    # The requests are stored, so the several steps of a fetch don't select them again.
    assert not _below(_initial_plan(requests), {"FileSourceScanExec", "SortMergeJoinExec", "BroadcastHashJoinExec"})


def test_a_custom_extractor_replaces_main_text(spark):
    base = data_dir("sf0.001")
    idx, cat = table(spark, base, "capture_index"), catalog(spark, base)
    members, lines = table(spark, base, "archive_members"), corpus_lines(spark, base)
    # An extractor that keeps only the title; a stand-in for any Column -> Column function.
    titles = raw_corpus(idx, cat, members, lines, "*.ar",
                        extractor=lambda html: F.regexp_extract(html, "(?is)<title>(.*?)</title>", 1))
    default = raw_corpus(idx, cat, members, lines, "*.ar")
    t = {(r.crawl_id, r.seq): r.content for r in titles.collect()}
    d = {(r.crawl_id, r.seq): r.content for r in default.collect()}
    assert t
    assert any(t[k] != d.get(k) for k in t)
    assert all("\n" not in v for v in t.values())
