"""Connected components against a plain union of sets."""

import numpy as np

from playmart.llm.components import connected_components, joined_components
from playmart.llm.near_duplicates import near_duplicate_groups


def by_hand(links):
    """Smallest reachable node of every node."""
    least = {n: n for link in links for n in link}
    for _ in least:
        for a, b in links:
            least[a] = least[b] = min(least[a], least[b])
    return least


def test_components_found_at_once_and_in_two_steps(spark):
    random = np.random.default_rng(5)
    links = [(int(a), int(b)) for a, b in random.integers(0, 120, (90, 2)) if a != b] + [(200 + i, 201 + i) for i in range(12)]
    tables = [spark.createDataFrame(part, "a long, b long") for part in (links, links[::2], links[1::2])]
    wanted = by_hand(links)
    assert {r.node: r.component for r in connected_components(tables[0]).collect()} == wanted
    rows = joined_components(connected_components(tables[1]), tables[2]).collect()
    assert len(rows) == len(wanted) and {r.node: r.component for r in rows} == wanted


def test_groups_equal_all_pairs_compared(spark, data_root):
    for folder in ("sf0.001", "odd"):
        docs = spark.read.parquet(f"{data_root}/{folder}/documents.parquet").select("doc_id", "text")
        sets, texts = {}, {r.doc_id: r.text for r in docs.collect()}
        for doc_id, text in texts.items():
            words = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "").replace("\x0b", " ").replace("\x0c", " ")
            words = [w for w in words.replace("\t", " ").replace("\n", " ").replace("\r", " ").split(" ") if w]
            sets[doc_id] = {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()
        holders = {}
        for doc_id, runs in sets.items():
            for run in runs:
                holders.setdefault(run, []).append(doc_id)
        pairs = {(ids[0], other) for ids in holders.values() for other in ids[1:]} | {
            (a, b) for ids in holders.values() if len(ids) < 40 for a in ids for b in ids if a < b}
        links = [(a, b) for a, b in pairs if 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b])]
        least = by_hand(links)
        found = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in near_duplicate_groups(docs).collect()}
        assert found == {d: (len(s), least.get(d, d), least.get(d, d) == d) for d, s in sets.items()}
