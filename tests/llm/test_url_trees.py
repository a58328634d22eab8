"""The template tree of the URL filter against a plain-Python version, and its use of evidence."""

import random
from collections import Counter, defaultdict

from rankpulse.llm import url_filter


def plain_verdicts(shapes, z=1.96):
    """{(host, shape): (template, verdict, evidence)} from {(host, shape): (pages, labelled, blocked)}."""
    own, total = Counter(), Counter()
    for (host, shape), (pages, _, _) in shapes.items():
        for i, name in enumerate(shape):
            own[host, shape[:i], name] += pages
            total[host, shape[:i]] += pages
    template = {k: tuple("*" if own[k[0], k[1][:i], n] < 0.02 * total[k[0], k[1][:i]] else n for i, n in enumerate(k[1])) for k in shapes}
    counts = defaultdict(lambda: [0, 0, 0])
    for k, values in shapes.items():
        for i, v in enumerate(values):
            counts[k[0], template[k]][i] += v
    after, siblings = defaultdict(Counter), defaultdict(Counter)
    for (host, t), (pages, _, _) in counts.items():
        for i, name in enumerate(t):
            after[host, t[:i], name][t[i + 1:i + 2]] += pages
            siblings[host, t[:i]][t[i + 1:i + 2]] += pages

    def alike(host, before, name):
        mine, everyone = after[host, before, name], siblings[host, before]
        n, size, freedom = sum(mine.values()), sum(everyone.values()), len(everyone) - 1
        chi = sum((mine[x] - n * everyone[x] / size) ** 2 / (n * everyone[x] / size) for x in everyone)
        part = 2 / (9 * max(freedom, 1))
        return chi <= freedom * (1 - part + z * part ** 0.5) ** 3 + 1e-9

    merged = {(h, t): tuple("*" if alike(h, t[:i], n) else n for i, n in enumerate(t)) for h, t in counts}
    everywhere = sum(c[2] for c in counts.values()) / (sum(c[1] for c in counts.values()) or 1)
    out = {}
    for k in shapes:
        host, t = k[0], template[k]
        _, labelled, blocked = counts[host, t]
        if labelled:
            ours = [c for (h, _), c in counts.items() if h == host]
            host_share = (sum(c[2] for c in ours) + 10 * everywhere) / (sum(c[1] for c in ours) + 10)
            bad, evidence = (blocked + 10 * host_share) / (labelled + 10) > 0.5 and blocked > labelled / 2, "own"
        else:
            near = [c[2] / c[1] for key, c in counts.items() if key[0] == host and merged[key] == merged[host, t] and c[1]]
            bad, evidence = bool(near) and (sum(near) + everywhere) / (len(near) + 1) > 0.75, "similar" if near else "none"
        out[k] = ("/".join(t), "block" if bad else "allow", evidence)
    return out


def test_trees_match_a_plain_version(spark):
    rng, shapes = random.Random(12), {}
    for host in map(str, range(25)):
        for _ in range(rng.randrange(1, 60)):
            shape = ("", *(rng.choice("abcdefgh") + rng.choice(["", "", "1"]) for _ in range(rng.randrange(4))))
            pages = rng.choice([1, 2, 5, 30, 400])
            labelled = rng.choice([0, 0, pages])
            shapes[host, shape] = (pages, labelled, labelled if int(host) % 3 else rng.randrange(labelled + 1))
    expected = plain_verdicts(shapes)
    rows = [(h, list(s), *v) for (h, s), v in shapes.items()]
    df = spark.createDataFrame(rows, "host string, shape array<string>, pages long, labelled long, blocked long")
    found = {(r["host"], tuple(r["shape"])): (r["template"], r["template_verdict"], r["evidence"]) for r in url_filter.template_verdicts(df).collect()}
    assert found == expected
    assert {("block", "similar"), ("allow", "similar"), ("block", "own"), ("allow", "none")} <= {v[1:] for v in found.values()}


def test_sections_like_many_blocked_ones_are_blocked(spark):
    """Five sections of items are blocked. A sixth looks the same; the forum does not."""
    rules = {f"site.com/deals{c}/": "block" for c in "abcde"}
    urls = [f"http://site.com/deals{c}/item/{i}" for c in "abcdef" for i in range(20)] + [f"http://site.com/forum/thread/{i}/last" for i in range(20)]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    found = {(r["path"].split("/")[1], r["verdict"], r["evidence"]) for r in url_filter.judge_urls(pages, rules).collect()}
    assert found == {*((f"deals{c}", "block", "rule") for c in "abcde"), ("dealsf", "block", "similar"), ("forum", "allow", "none")}
