"""Link closure and connected components against breadth-first search in Python."""

from collections import defaultdict, deque

from stationlake.operators import graph

H = "https://wxapi.example.test/"


def _landings(spark):
    # Made-up landings: two stations share a county, one office chain has a cycle.
    st = spark.createDataFrame([("S1", H + "zones/county/CAC001"), ("S2", H + "zones/county/CAC001"),
                                ("S3", H + "zones/county/NVC002"), ("S4", None), (None, H + "zones/county/X")],
                               "stationIdentifier string, county string")
    co = spark.createDataFrame([("CAC001", H + "offices/AAA"), ("NVC002", None), ("ZZC009", H + "offices/QQQ")],
                               "id string, forecastOffice string")
    of = spark.createDataFrame([("AAA", H + "offices/BBB"), ("BBB", H + "offices/AAA"), ("CCC", None)],
                               "id string, parentOrganization string")
    return st, co, of


def test_closure_depths(spark):
    st, co, of = _landings(spark)
    seeds = st.where("stationIdentifier IS NOT NULL").selectExpr(f"concat('{H}stations/', stationIdentifier) AS url")
    got = {r.url: r.depth for r in graph.link_closure(seeds, graph.link_edges(st, co, of)).collect()}
    edges = defaultdict(set)
    for r in graph.link_edges(st, co, of).collect():
        edges[r.src].add(r.dst)
    want, queue = {}, deque()
    for r in seeds.collect():
        want[r.url] = 0
        queue.append(r.url)
    while queue:
        u = queue.popleft()
        for v in edges[u]:
            if v not in want:
                want[v] = want[u] + 1
                queue.append(v)
    assert got == want
    assert got[H + "offices/BBB"] == 3


def test_components_smallest_label(spark):
    st, co, of = _landings(spark)
    edges = graph.component_edges(st, co, of)
    nodes = edges.selectExpr("a AS node").union(edges.selectExpr("b AS node")).where("node IS NOT NULL").distinct()
    got = {r.node: r.component for r in graph.components(nodes, edges).collect()}
    adj = defaultdict(set)
    for r in edges.collect():
        if r.a and r.b:
            adj[r.a].add(r.b)
            adj[r.b].add(r.a)
    for node in got:
        seen, queue = {node}, deque([node])
        while queue:
            u = queue.popleft()
            for v in adj[u] - seen:
                seen.add(v)
                queue.append(v)
        assert got[node] == min(seen)
    assert got["station:S1"] == got["office:BBB"] == "county:CAC001"
