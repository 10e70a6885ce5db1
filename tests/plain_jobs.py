"""Pure Python reference implementations that compute expected job output from a data directory.

Each public method of `ReferenceJobs` is named after the corresponding job.
"""

import itertools
import json
import math
import re
import string
from collections import Counter, defaultdict
from datetime import timedelta

from tests.brute_force import (
    components,
    shortest_distances,
    extract_citation_graph,
    build_undirected_adjacency,
    string_hash,
    build_adjacency,
)
from tests.datasets import read_rows


def title_to_label(title: str) -> str:
    allowed = string.ascii_letters + string.digits + string.whitespace
    return "".join(character for character in title if character in allowed)


def top_ten(counts: dict) -> list[tuple]:
    """Return (rank, key, count) for the ten highest counts, breaking ties by ascending key."""
    ranked_keys = sorted(counts, key=lambda key: (-counts[key], key))[:10]
    return [(rank, key, counts[key]) for rank, key in enumerate(ranked_keys, 1)]


def parse_graph_elements(files: list[dict]) -> dict[str, tuple[list, list, list]]:
    """Return the nodes, edges and malformed file names for each saved graph."""
    graphs = defaultdict(lambda: ([], [], []))
    for file in files:
        if not (
            name_match := re.fullmatch(
                r"(.*?)(_vertices|_edges|)\.json", file["file_name"]
            )
        ):
            continue
        nodes, edges, malformed_files = graphs[name_match[1]]
        try:
            content = json.loads(file["body"])
            element_lists = {"_vertices": (content, []), "_edges": ([], content)}.get(
                name_match[2]
            ) or (
                content["nodes"],
                content["edges" if "edges" in content else "links"],
            )
        except (ValueError, KeyError, TypeError):
            element_lists = None, None
        if all(isinstance(elements, list) for elements in element_lists):
            nodes += element_lists[0]
            edges += [(edge["source"], edge["target"]) for edge in element_lists[1]]
        else:
            malformed_files.append(file["file_name"])
    return graphs


class ReferenceJobs:
    def __init__(self, data_dir: str):
        self._table = lambda name: read_rows(data_dir, name)
        self._rows = rows = [
            row for row in self._table("papers") if row["id"] is not None
        ]
        self._ids, self._cited = extract_citation_graph(rows)
        self._links = build_undirected_adjacency(self._cited)
        self._mentions = [(row["id"], ref) for row in rows for ref in row["refs"] or []]
        self._years = self._least((row["id"], row["year"]) for row in rows)
        self._bylines = [
            (row["id"], author)
            for row in rows
            for author in row["authors"] or []
            if author
        ]
        self._authors = build_adjacency(
            (paper, author["id"]) for paper, author in self._bylines if author["id"]
        )

        records = {(row["id"], row["title"], row["year"]) for row in rows}
        sorted_records = sorted(
            records, key=lambda record: [(value is None, value) for value in record]
        )
        self._vertices = {
            string_hash(record[0]): record for record in reversed(sorted_records)
        }
        self._edges = [
            (string_hash(src), string_hash(dst))
            for src, dst in self._mentions
            if dst in self._ids
        ]
        self._degrees = Counter(itertools.chain(*self._edges))
        self._components = components(self._vertices, self._edges)

        changes = [row for row in self._table("paper_changes") if row["id"] is not None]
        changes.sort(key=lambda row: (row["changed_at"], row["change_id"]))
        self._upserts = [row for row in changes if row["op"] != "delete"]
        latest_changes = {row["id"]: row for row in changes}
        self._live = {
            paper: row for paper, row in latest_changes.items() if row["op"] != "delete"
        }

    @staticmethod
    def _least(pairs) -> dict:
        values_by_key = build_adjacency(pair for pair in pairs if pair[1] is not None)
        return {key: min(values) for key, values in values_by_key.items()}

    def _size_at(self, min_degree: int) -> tuple[int, int]:
        retained_vertices = {
            vid for vid in self._vertices if self._degrees[vid] >= min_degree
        }
        return len(retained_vertices), sum(
            map(retained_vertices.issuperset, self._edges)
        )

    def degree_filter_report(self):
        totals = len(self._table("papers")), len(self._ids)
        return [(degree, *totals, *self._size_at(degree)) for degree in (0, 3, 5)]

    def degree_threshold_sweep(self):
        counts = Counter(self._degrees[vid] for vid in self._vertices)
        return [
            (degree, count, *self._size_at(degree)) for degree, count in counts.items()
        ]

    def missing_cited_papers(self):
        dangling_refs = [
            (dst, src) for src, dst in self._mentions if dst not in {None, *self._ids}
        ]
        counts = Counter(dst for dst, _ in dangling_refs)
        for ref, citing_papers in build_adjacency(dangling_refs).items():
            vid = string_hash(ref)
            yield ref, vid, counts[ref], len(citing_papers), vid not in self._vertices

    def vertex_id_collisions(self):
        counts = Counter(string_hash(row["id"]) for row in self._rows)
        for vid, ids in build_adjacency(
            (string_hash(paper), paper) for paper in self._ids
        ).items():
            if counts[vid] > 1:
                yield vid, counts[vid], sorted(ids), (
                    "collision" if len(ids) > 1 else "repeated_id"
                )

    def title_label_clashes(self):
        paper_titles = [
            (row["id"], row["title"]) for row in self._rows if row["title"] is not None
        ]
        for label, pairs in build_adjacency(
            (title_to_label(pair[1]), pair) for pair in paper_titles
        ).items():
            ids, titles = map(set, zip(*pairs))
            if len(ids) > 1:
                yield label, len(ids), len(titles), min(ids)

    def component_size_distribution(self):
        sizes = list(map(len, self._components))
        for size, count in Counter(sizes).items():
            retained_sizes = [other_size for other_size in sizes if other_size >= size]
            yield size, count, len(retained_sizes), sum(retained_sizes)

    def component_profiles(self):
        for members in (
            component for component in self._components if len(component) > 1
        ):
            years = {self._vertices[vid][2] for vid in members} - {None}
            hub = min(members, key=lambda vid: (-self._degrees[vid], vid))
            sizes = len(members), sum(src in members for src, _ in self._edges)
            year_range = min(years, default=None), max(years, default=None)
            yield min(members), *sizes, *year_range, *self._vertices[hub][
                :2
            ], self._degrees[hub]

    def component_growth(self):
        for cutoff in range(1980, 2021, 10):
            ids = {paper for paper, year in self._years.items() if year <= cutoff}
            citations = list(filter(ids.issuperset, self._cited))
            sizes = list(map(len, components(ids, citations)))
            yield cutoff, len(ids), len(citations), len(sizes), max(sizes, default=0)

    def export_stored_graph(self):
        titles = {
            vid: title
            for vid, (_, title, _) in self._vertices.items()
            if title is not None
        }
        for vid, title in titles.items():
            yield "json", "vertex", str(vid), title, None, None
            yield "csv", "vertex", title_to_label(title), None, None, None
        for edge in self._edges:
            yield "json", "edge", None, None, *map(str, edge)
            if titles.keys() >= set(edge):
                yield "csv", "edge", None, None, *(
                    title_to_label(titles[vid]) for vid in edge
                )

    def venue_citation_graph(self):
        raw_venues = (
            (row["id"], (row["venue"] or {}).get("raw") or "") for row in self._rows
        )
        venues = self._least(
            (paper, name.strip(" ").lower() or None) for paper, name in raw_venues
        )
        venue_pairs = ((venues.get(src), venues.get(dst)) for src, dst in self._cited)
        counts = Counter(
            pair for pair in venue_pairs if None not in pair and pair[0] != pair[1]
        )
        totals = Counter(src for src, _ in counts.elements())
        return [
            (*pair, count, count / totals[pair[0]]) for pair, count in counts.items()
        ]

    def field_citation_graph(self):
        weights = defaultdict(Counter)
        flows = defaultdict(list)
        for row in self._rows:
            for field in filter(None, row["fos"] or []):
                if field["name"] is not None and 0 < (field["w"] or 0) < math.inf:
                    weights[row["id"]] |= Counter({field["name"]: field["w"]})
        for src_weights, dst_weights in (
            (weights[src], weights[dst]) for src, dst in self._cited
        ):
            for a, b in itertools.product(src_weights, dst_weights):
                flows[a, b].append(
                    src_weights[a]
                    / src_weights.total()
                    * dst_weights[b]
                    / dst_weights.total()
                )
        return [(*pair, len(shares), sum(shares)) for pair, shares in flows.items()]

    def author_citation_graph(self):
        citations_by_pair = build_adjacency(
            (pair, citation)
            for citation in self._cited
            for pair in itertools.product(*(self._authors[paper] for paper in citation))
            if pair[0] != pair[1]
        )
        return [
            (*pair, len(citations), len({dst for _, dst in citations}))
            for pair, citations in citations_by_pair.items()
        ]

    def coauthor_graph(self):
        papers_by_pair = build_adjacency(
            (pair, paper)
            for paper, authors in self._authors.items()
            for pair in itertools.combinations(sorted(authors), 2)
        )
        for pair, papers in papers_by_pair.items():
            years = [self._years[paper] for paper in papers if paper in self._years]
            strength = sum(1 / (len(self._authors[paper]) - 1) for paper in papers)
            yield *pair, len(papers), strength, min(years, default=None), max(
                years, default=None
            )

    def coauthor_components(self):
        author_sets = list(filter(None, self._authors.values()))
        edges = [
            (min(authors), author) for authors in author_sets for author in authors
        ]
        for component in components(set().union(*author_sets), edges):
            n_papers = sum(authors <= component for authors in author_sets)
            yield from (
                (author, min(component), len(component), n_papers)
                for author in component
            )

    def author_impact(self):
        citing_papers = build_adjacency((dst, src) for src, dst in self._cited)
        papers_by_author = build_adjacency(
            (author_id, paper)
            for paper, authors in self._authors.items()
            for author_id in authors
        )
        for author, papers in papers_by_author.items():
            counts = sorted(
                (len(citing_papers[paper]) for paper in papers), reverse=True
            )
            n_self_citations = sum(
                len(citing_papers[paper] & papers) for paper in papers
            )
            h_index = sum(count >= rank for rank, count in enumerate(counts, 1))
            yield author, len(papers), sum(counts), n_self_citations, h_index

    def organisation_graph(self):
        affiliations = (
            ((author["org"] or "").strip(" ").lower(), paper)
            for paper, author in self._bylines
        )
        papers_by_org = build_adjacency(pair for pair in affiliations if pair[0])
        for a, b in itertools.combinations(sorted(papers_by_org), 2):
            if n_shared := len(papers_by_org[a] & papers_by_org[b]):
                yield a, b, n_shared, n_shared / len(
                    papers_by_org[a] | papers_by_org[b]
                )

    def citation_ancestry(self):
        for source in {
            row["from_id"] for row in self._table("path_requests")
        } & self._ids:
            distances = shortest_distances(build_adjacency(self._cited), [source])
            yield from (
                (source, paper, depth) for paper, depth in distances.items() if depth
            )

    def most_cited_per_year(self):
        reported_counts = build_adjacency(
            (row["id"], row["n_citation"]) for row in self._rows
        )
        for year in set(self._years.values()):
            counts = Counter(
                dst for _, dst in self._cited if self._years.get(dst) == year
            )
            for rank, paper, count in top_ten(counts):
                yield year, rank, paper, count, max(
                    reported_counts[paper] - {None}, default=None
                )

    def related_paper_scores(self):
        watched_authors = {row["author_id"] for row in self._table("watched_authors")}
        seed_papers = {
            paper
            for paper, authors in self._authors.items()
            if authors & watched_authors
        }
        probabilities = dict.fromkeys(seed_papers, 1 / len(seed_papers))
        scores = Counter()
        for step in range(11):
            next_probabilities = Counter()
            for paper, probability in probabilities.items():
                scores[paper] += 0.15 * 0.85**step * probability
                targets = self._links[paper] or [paper]
                next_probabilities.update(
                    dict.fromkeys(targets, probability / len(targets))
                )
            probabilities = next_probabilities
        return [(paper, score, paper in seed_papers) for paper, score in scores.items()]

    def triangle_counts(self):
        for paper in self._ids:
            neighbour_pairs = list(itertools.combinations(self._links[paper], 2))
            n_triangles = sum(a in self._links[b] for a, b in neighbour_pairs)
            yield paper, len(self._links[paper]), n_triangles, n_triangles / max(
                len(neighbour_pairs), 1
            )

    def citation_communities(self):
        labels = {paper: paper for paper in self._ids}
        for _ in range(5):
            labels = {
                paper: top_ten(
                    Counter(labels[node] for node in (paper, *self._links[paper]))
                )[0][1]
                for paper in self._ids
            }
        sizes = Counter(labels.values())
        return [(paper, label, sizes[label]) for paper, label in labels.items()]

    def check_saved_graphs(self):
        for name, (nodes, edges, malformed_files) in parse_graph_elements(
            self._table("saved_graphs")
        ).items():
            ids = {node["id"] for node in nodes}
            duplicate_counts = len(nodes) - len(ids), len(edges) - len(set(edges))
            n_dangling = sum(not ids.issuperset(edge) for edge in edges)
            yield name, len(malformed_files), len(nodes), len(
                edges
            ), *duplicate_counts, n_dangling

    def mend_saved_graphs(self):
        for name, (nodes, edges, _) in parse_graph_elements(
            self._table("saved_graphs")
        ).items():
            labels = self._least(
                (
                    node["id"],
                    node.get("title") if node.get("label") is None else node["label"],
                )
                for node in nodes
            )
            ids = {node["id"] for node in nodes}
            yield from (
                (name, "node", node_id, labels.get(node_id), None, None)
                for node_id in ids
            )
            for edge in filter(ids.issuperset, set(edges)):
                yield name, "edge", None, None, *edge

    def stream_latest_papers(self):
        fields = "id", "change_id", "title", "year", "refs"
        return [[row[field] for field in fields] for row in self._live.values()]

    def stream_daily_top_cited(self):
        citations_by_day = build_adjacency(
            (row["changed_at"].date(), (row["id"], ref))
            for row in self._upserts
            for ref in row["refs"] or []
            if ref
            and ref != row["id"]
            and row["received_at"] - row["changed_at"] <= timedelta(1)
        )
        for day, citations in citations_by_day.items():
            yield from (
                (day, *entry) for entry in top_ten(Counter(dst for _, dst in citations))
            )

    def stream_resolved_citations(self):
        arrival_times = self._least(
            (row["id"], row["received_at"]) for row in self._upserts
        )
        first_citation_times = self._least(
            ((row["id"], ref), row["received_at"])
            for row in self._upserts
            for ref in set(row["refs"] or []) - {None, row["id"]}
        )
        for (src, dst), first_cited_at in first_citation_times.items():
            if dst in self._ids:
                yield src, dst, "stored", 0
            elif dst in arrival_times:
                yield src, dst, "arrived", max(
                    (arrival_times[dst] - first_cited_at) // timedelta(seconds=1), 0
                )
            else:
                yield src, dst, "waiting", None

    def stream_degree_filter(self):
        references = [
            (paper, ref)
            for paper, row in self._live.items()
            for ref in row["refs"] or []
        ]
        out_degrees, in_degrees = map(
            Counter, zip(*(pair for pair in references if pair[1] in self._live))
        )
        degrees = (out_degrees + in_degrees).items()
        return [
            (node, in_degrees[node], out_degrees[node], degree)
            for node, degree in degrees
            if degree >= 3
        ]

    def stream_components(self):
        for members in components(*extract_citation_graph(self._upserts)):
            yield from ((paper, min(members), len(members)) for paper in members)
