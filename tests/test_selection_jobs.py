"""Index, pattern, shard and build jobs against plain Python."""

import pytest

from pampa import jobs
from tests import brute
from tests.conftest import data_dir

SFS = ["sf0.01", "odd"]


def _caps(base):
    return brute.table(base, "capture_index").to_dict("records")


def _ranks(base):
    return dict(zip(*brute.table(base, "crawl_catalog")[["crawl_id", "crawl_rank"]].values.T))


@pytest.mark.parametrize("sf", SFS)
def test_url_pattern_match(spark, sf):
    base = data_dir(sf)
    pats = brute.table(base, "url_patterns").to_dict("records")
    exp = []
    for p in pats:
        norm, kind = brute.norm_pattern(p["pattern"])
        for c in _caps(base):
            if brute.matches(norm, kind, c["url"]):
                exp.append((p["pattern_id"], c["crawl_id"], c["seq"], c["url"]))
    got = [tuple(r) for r in jobs.url_pattern_match(spark, base).collect()]
    assert sorted(got, key=repr) == sorted(exp, key=repr)


@pytest.mark.parametrize("sf", SFS)
def test_pattern_validation(spark, sf):
    base = data_dir(sf)
    exp = {}
    for p in brute.table(base, "url_patterns").to_dict("records"):
        norm, kind = brute.norm_pattern(p["pattern"])
        exp[p["pattern_id"]] = (norm, kind, kind is not None)
    got = {r.pattern_id: (r.norm, r.kind, r.ok) for r in jobs.pattern_validation(spark, base).collect()}
    assert got == exp


@pytest.mark.parametrize("sf", SFS)
def test_match_key_and_quarantine(spark, sf):
    base = data_dir(sf)
    exp = sorted(((c["crawl_id"], c["seq"], *brute.host_and_key(c["url"])) for c in _caps(base)), key=repr)
    got = sorted(((r.crawl_id, r.seq, r.host, r.match_key) for r in jobs.match_key(spark, base).collect()), key=repr)
    assert got == exp
    ranks = _ranks(base)
    q = []
    for c in _caps(base):
        if c["crawl_id"] not in ranks:
            q.append((c["crawl_id"], c["seq"], "unknown_crawl"))
        elif brute.host_and_key(c["url"])[0] is None:
            q.append((c["crawl_id"], c["seq"], "bad_url"))
        elif brute.byte_range(c["offset"], c["length"]) is None:
            q.append((c["crawl_id"], c["seq"], "invalid_range"))
    got = sorted(((r.crawl_id, r.seq, r.reason) for r in jobs.index_quarantine(spark, base).collect()), key=repr)
    assert got == sorted(q, key=repr)


@pytest.mark.parametrize("sf", SFS)
def test_assign_shards_round_robin(spark, sf):
    base = data_dir(sf)
    norm, kind = brute.norm_pattern("*.ar")
    per_crawl = {}
    for c in _caps(base):
        if brute.matches(norm, kind, c["url"]):
            per_crawl.setdefault(c["crawl_id"], []).append(c["seq"])
    got = {}
    for r in jobs.assign_shards(spark, base, n=3).collect():
        got.setdefault(r.crawl_id, []).append((r.position, r.seq, r.shard))
    for crawl, seqs in per_crawl.items():
        rows = sorted(got[crawl])
        assert [p for p, _s, _h in rows] == list(range(len(seqs)))
        assert [s for _p, s, _h in rows] == sorted(seqs)
        assert all(h == p % 3 for p, _s, h in rows)
    assert set(got) == set(per_crawl)


def test_assign_shards_rejects_zero(spark):
    with pytest.raises(ValueError):
        jobs.assign_shards(spark, data_dir("sf0.001"), n=0)


@pytest.mark.parametrize("sf", SFS)
def test_url_shards_laws(spark, sf):
    base = data_dir(sf)
    a = {(r.crawl_id, r.seq, r.url, r.shard) for r in jobs.url_shards(spark, base, n=4).collect()}
    by_url = {}
    for _c, _s, u, h in a:
        by_url.setdefault(u, set()).add(h)
        assert 0 <= h < 4
    assert all(len(v) == 1 for v in by_url.values())


@pytest.mark.parametrize("sf", SFS)
def test_skip_stored_and_dedup_before_fetch(spark, sf):
    base = data_dir(sf)
    stored = brute.stored_url_set(base)
    ranks = _ranks(base)
    norm, kind = brute.norm_pattern("*.ar")
    m = [c for c in _caps(base) if brute.matches(norm, kind, c["url"])]
    exp = sorted(((c["crawl_id"], c["seq"], c["url"]) for c in m if c["url"] not in stored), key=repr)
    got = sorted((tuple(r) for r in jobs.skip_stored(spark, base).collect()), key=repr)
    assert got == exp
    best = {}
    for c in m:
        if c["url"] in stored or c["crawl_id"] not in ranks:
            continue
        k = (ranks[c["crawl_id"]], c["seq"])
        cur = best.get(c["url"])
        best[c["url"]] = (min(cur[0], k) if cur else k, (cur[1] if cur else 0) + 1, )
        if best[c["url"]][0] == k:
            best[c["url"]] = (k, best[c["url"]][1], c["crawl_id"])
        else:
            best[c["url"]] = (best[c["url"]][0], best[c["url"]][1], cur[2])
    got = {r.url: (r.crawl_id, r.seq, r.n_captures) for r in jobs.dedup_before_fetch(spark, base).collect()}
    assert got == {u: (v[2], v[0][1], v[1]) for u, v in best.items()}


@pytest.mark.parametrize("sf", ["sf0.01"])
def test_build_clean_corpus_composes(spark, sf):
    base = data_dir(sf)
    outcomes = {(r.crawl_id, r.seq): (r.status, r.text) for r in brute.capture_outcomes(base).itertuples()}
    stored = brute.stored_url_set(base)
    ranks = _ranks(base)
    norm, kind = brute.norm_pattern("*.ar")
    exp = []
    for c in _caps(base):
        if c["crawl_id"] in ranks and brute.matches(norm, kind, c["url"]) and c["url"] not in stored:
            st, txt = outcomes[(c["crawl_id"], c["seq"])]
            if st == "ok":
                exp.append((c["crawl_id"], 0, c["seq"], c["url"], txt))
    got = [tuple(r) for r in jobs.build_clean_corpus(spark, base).collect()]
    assert sorted(got, key=repr) == sorted(exp, key=repr)
    stats = {(r.crawl_id, r.status): r.n for r in jobs.run_stats(spark, base).collect()}
    assert sum(v for (c, s), v in stats.items() if s == "ok") == len(exp)


def test_worker_shards_partition_the_crawl(spark):
    base = data_dir("sf0.01")
    crawl = jobs.first_crawl(spark, base).head().crawl_id
    full = {(r.seq, r.shard) for r in jobs.build_clean_corpus(spark, base, n=3, crawl=crawl.lower()).collect()}
    parts = [
        {(r.seq, r.shard) for r in jobs.worker_shard(spark, base, crawl=crawl, worker_id=w, n=3).collect()}
        for w in range(3)
    ]
    assert set().union(*parts) == full
    assert sum(len(p) for p in parts) == len(full)
    with pytest.raises(ValueError):
        jobs.worker_shard(spark, base, crawl=crawl, worker_id=3, n=3)
    with pytest.raises(ValueError):
        jobs.worker_shard(spark, base, crawl="", worker_id=0, n=1)


def test_sharded_write_reads_back_the_build(spark):
    base = data_dir("sf0.01")
    built = sorted(
        (r.crawl_id.replace("/", "-"), r.shard, r.url, r.content)
        for r in jobs.build_clean_corpus(spark, base, n=3).collect()
    )
    back = sorted(tuple(r) for r in jobs.sharded_write(spark, base, n=3).collect())
    assert back == built and len({r[1] for r in back}) == 3


def test_shard_sizes_sum_the_build(spark):
    base = data_dir("sf0.01")
    built = jobs.build_clean_corpus(spark, base, n=3).collect()
    exp = {}
    for r in built:
        d = exp.setdefault((r.crawl_id, r.shard), [0, 0, 0])
        d[0] += 1
        d[1] += len(r.content)
        d[2] += len(r.content.encode("utf-8"))
    got = {(r.crawl_id, r.shard): [r.docs, r.chars, r.bytes] for r in jobs.shard_sizes(spark, base, n=3).collect()}
    assert got == exp
