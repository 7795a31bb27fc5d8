"""Pure Python reference implementations of logic that SQL cannot express, for small inputs."""

import json
import re
from collections import Counter, defaultdict
from collections.abc import Callable, Collection, Hashable, Iterable, Mapping
from datetime import datetime, timedelta
from itertools import pairwise
from operator import itemgetter

from tests.compare import reference_sql_rows


def group_by_key(
    rows: Iterable[dict], key: Callable[[dict], Hashable]
) -> dict[Hashable, list[dict]]:
    """Group rows by the given key function."""
    groups = defaultdict(list)
    for row in rows:
        groups[key(row)].append(row)
    return groups


def pages(data_dir: str) -> list[dict]:
    """Return the latest version of each page, ordered by creation time."""
    return sorted(
        reference_sql_rows(data_dir, "latest_writes"),
        key=itemgetter("created_at", "page_id"),
    )


def components(edges: Iterable[Iterable[int]]) -> list[set[int]]:
    """Return the connected components. An edge may connect more than two nodes."""
    result: list[set[int]] = []
    for edge in map(set, edges):
        overlapping = [component for component in result if component & edge]
        result = [component for component in result if not component & edge]
        result.append(edge.union(*overlapping))
    return result


def resolve_chain(targets: dict, node: Hashable) -> tuple:
    """Follow ``targets`` and return the final node and hop count, or (None, None) on a cycle."""
    for hops in range(len(targets) + 1):
        if node not in targets:
            return node, hops
        node = targets[node]
    return None, None


def recreation_rings(data_dir: str) -> list[tuple]:
    """Return each linked author, their component's minimum ID and size, and shared title count."""
    valid_pages = [
        p
        for p in pages(data_dir)
        if p["user_id"] and p["domain"] is not None and p["title"]
    ]
    title_groups = group_by_key(
        valid_pages, lambda page: (page["domain"], page["title"])
    ).values()
    author_sets = [
        users
        for group in title_groups
        if len(users := {p["user_id"] for p in group}) > 1
    ]
    return [
        (
            user,
            min(component),
            len(component),
            sum(user in users for users in author_sets),
        )
        for component in components(author_sets)
        for user in component
    ]


def redirect_chains(data_dir: str) -> list[tuple]:
    """Return each redirect with its direct target, final title, hop count and status."""
    sort_columns = ("created_at", "logged_at", "log_partition", "log_offset")
    events = sorted(
        reference_sql_rows(data_dir, "accepted_records"), key=itemgetter(*sort_columns)
    )
    latest_events = {
        key: e for e in events if None not in (key := (e["domain"], e["title"]))
    }
    targets = {
        key: (key[0], links[-1].replace(" ", "_"))
        for key, event in latest_events.items()
        if event["is_redirect"]
        and (links := re.findall(r"\[\[([^][]+)]]", event["comment_text"] or ""))
    }
    rows = []
    for key, (_, target) in targets.items():
        final_key, hops = resolve_chain(targets, key)
        status = (
            "loop"
            if final_key is None
            else "resolved" if final_key in latest_events else "unseen"
        )
        rows.append((*key, target, final_key and final_key[1], hops, status))
    return rows


def domain_flow_rank(data_dir: str) -> list[tuple]:
    """Return each site's inbound and outbound transition counts and 20-iteration PageRank."""
    valid_pages = [
        page
        for page in pages(data_dir)
        if page["user_id"] and page["domain"] is not None
    ]
    transitions = Counter(
        (previous["domain"], current["domain"])
        for user_pages in group_by_key(
            valid_pages, lambda page: page["user_id"]
        ).values()
        for previous, current in pairwise(user_pages)
        if previous["domain"] != current["domain"]
    )
    sites = {page["domain"] for page in valid_pages}
    out_degree = Counter(source for source, _ in transitions.elements())
    in_degree = Counter(target for _, target in transitions.elements())
    scores = pagerank_scores(sites, transitions, steps=20)
    return [(site, in_degree[site], out_degree[site], scores[site]) for site in sites]


def pagerank_scores(
    sites: Collection[str], transitions: Mapping[tuple, int], steps: int
) -> dict[str, float]:
    """Compute each site's PageRank over ``steps`` iterations, weighted by transition counts."""
    out_degree = Counter(source for source, _ in Counter(transitions).elements())
    scores = dict.fromkeys(sites, 1 / len(sites))
    for _ in range(steps):
        dangling_mass = sum(scores[site] for site in sites if not out_degree[site])
        contributions = dict.fromkeys(sites, dangling_mass / len(sites))
        for (source, target), count in transitions.items():
            contributions[target] += scores[source] * count / out_degree[source]
        scores = {
            site: 0.15 / len(sites) + 0.85 * contributions[site] for site in sites
        }
    return scores


def count_on_time_and_total_pages(
    data_dir: str, allowed_lateness: timedelta
) -> tuple[Counter, Counter]:
    """Return on-time and total counts of distinct logged pages per hour and site."""
    events = reference_sql_rows(data_dir, "accepted_records")
    on_time_pages = set()
    all_pages = set()
    max_event_time = datetime.min
    for _, group in sorted(group_by_key(events, itemgetter("logged_at")).items()):
        max_event_time = max(max_event_time, *(event["created_at"] for event in group))
        for event in group:
            page = itemgetter("event_hour", "domain", "page_id", "created_at")(event)
            all_pages.add(page)
            if max_event_time - event["created_at"] < allowed_lateness:
                on_time_pages.add(page)
    return tuple(
        Counter(p[:2] for p in page_set if p[1] is not None)
        for page_set in (on_time_pages, all_pages)
    )


def author_profiles(data_dir: str) -> list[tuple]:
    """Return each author's page, site and active hour counts and fraction of bot-flagged pages."""
    return [
        (
            user,
            len(user_pages),
            len({page["domain"] for page in user_pages} - {None}),
            len({page["event_hour"] for page in user_pages}),
            sum(page["is_bot"] is True for page in user_pages) / len(user_pages),
        )
        for user, user_pages in group_by_key(
            pages(data_dir), itemgetter("user_id")
        ).items()
        if user
    ]


def area_under_roc(positives: Collection[float], negatives: Collection[float]) -> float:
    """Return the probability that a positive scores above a negative, counting ties as half."""
    u_statistic = sum(
        (pos > neg) + (pos == neg) / 2 for pos in positives for neg in negatives
    )
    return u_statistic / (len(positives) * len(negatives))


def is_json(text: str) -> bool:
    """Check that ``text`` is one JSON value, rejecting the NaN and Infinity that Python allows."""

    def reject_constant(constant: str) -> None:
        raise ValueError(constant)

    try:
        json.loads(text, parse_constant=reject_constant)
    except ValueError:
        return False
    return True
