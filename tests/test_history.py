"""The catalog over time and distinct names over spans, against plain versions on the supplied nodes."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict

from lineweave import jobs as J
from lineweave.operators import history as H
from lineweave.operators import stale as ST
from lineweave.session import read_table


def flows_by_domain(spark, folder):
    """(time, flow_id, names) of every flow of each domain, in order; of equal times only the last."""
    times = {r.flow_id: r.flow_at for r in ST.flow_times(read_table(spark, folder, "plan_nodes")).collect()}
    sent = defaultdict(set)
    for r in J.export_requests(spark, folder).where("phase < 6").select("flow_id", "domain", "type_name", "qualified_name").collect():
        sent[r.domain, times[r.flow_id], r.flow_id].add((r.type_name, r.qualified_name))
    latest = {(domain, at): (flow, names) for (domain, at, flow), names in sorted(sent.items())}
    found = defaultdict(list)
    for (domain, at), (flow, names) in sorted(latest.items()):
        found[domain].append((at, flow, names))
    return found


def test_spans_and_moments(spark, odd_dir):
    flows, expected = flows_by_domain(spark, odd_dir), set()
    for domain, ordered in flows.items():
        open_ = {}
        for at, _, names in ordered:
            expected |= {(domain, name, kind, open_.pop((kind, name)), at) for kind, name in set(open_) - names}
            open_ = dict.fromkeys(names, at) | open_
        expected |= {(domain, name, kind, since, None) for (kind, name), since in open_.items()}
    found = J.catalog_history(spark, odd_dir).collect()
    assert len(found) == len(expected) and {tuple(r) for r in found} == expected

    busiest = sorted(flows, key=lambda d: -len(flows[d]))[:3]
    moments = [(d, at + shift) for d in busiest for at, *_ in flows[d][:4] + flows[d][-2:] for shift in (dt.timedelta(0), dt.timedelta(seconds=-1), dt.timedelta(days=3))]
    wanted = {(d, m, *e) for d, m in moments for e in ([names for at, _, names in flows[d] if at <= m] or [()])[-1]}
    asked = spark.createDataFrame(sorted(set(moments)), "domain string, moment timestamp_ntz")
    times = ST.flow_times(read_table(spark, odd_dir, "plan_nodes"))
    assert {tuple(r) for r in H.entities_at(asked, J.qualify_nodes(spark, odd_dir), times).collect()} == wanted


def test_distinct_names_are_within_five_percent(spark, odd_dir):
    times = {r.flow_id: r.flow_at for r in ST.flow_times(read_table(spark, odd_dir, "plan_nodes")).collect()}
    names = defaultdict(lambda: defaultdict(set))
    for r in J.qualify_nodes(spark, odd_dir).select("flow_id", "domain", "qualified_name").collect():
        names[r.domain][times[r.flow_id].date()].add(r.qualified_name)
    exact = {(d, a, b): len(set().union(*[days[x] for x in days if a <= x <= b])) for d, days in names.items() for a in days for b in days if a <= b}
    found = {(r.domain, r.first_day, r.last_day): r.est_names for r in J.distinct_names_by_span(spark, odd_dir).collect()}
    assert found.keys() == exact.keys()
    assert all(abs(found[k] - n) <= 0.05 * n for k, n in exact.items())
