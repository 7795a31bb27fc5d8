"""Tests that injected campaigns are fully detected among near misses. All titles are synthetic."""

import random
import string

import pytest

from pagetide.analytics.campaigns import detect_campaigns
from tests.builders import make_dataframe, write
from tests.compare import collect_sorted_rows


@pytest.fixture
def pages(spark):
    rng = random.Random(3)

    def random_word():
        return "".join(rng.choices(string.ascii_lowercase, k=8))

    common_words = [random_word() for _ in range(20)]
    campaign_pages = [
        *((f"File:Harbour_view_1957_{n:03}.jpg", 1, "a.example") for n in range(20)),
        *((f"Hárbour View 1960 {n}", 100 + n, "b.example") for n in range(10)),
        *((f"Вид_гавани_1957_{n}", 2, "c.example") for n in range(12)),
        *((f"{random_word()}_(album)", 3, "a.example") for _ in range(15)),
        *((f"第{n}号", 4, None) for n in range(10)),
    ]
    non_campaign_pages = [
        *((f"Short_series_{n}", 5, "a.example") for n in range(9)),
        *((f"Ada_{random_word()}", 200 + n, "a.example") for n in range(30)),
        *((str(1900 + n), 300 + n, "a.example") for n in range(30)),
        *(
            (f"{rng.choice(common_words)}_{random_word()}", 6, "a.example")
            for _ in range(400)
        ),
        *((title, 8, "a.example") for title in ("Sandbox_1", "Lake", "", None) * 20),
    ]
    writes = [
        write(write_id, title=title, user_id=user_id, domain=domain)
        for write_id, (title, user_id, domain) in enumerate(
            campaign_pages + non_campaign_pages
        )
    ]
    return make_dataframe(spark, "page_rows", writes)


def test_detects_campaigns_and_families_across_authors_domains_and_scripts(pages):
    metric_columns = (
        "campaigns",
        "page_count",
        "authors",
        "domains",
        "scripts",
        "top_user_id",
    )
    assert collect_sorted_rows(
        detect_campaigns(pages), "scope", "pattern", *metric_columns
    ) == [
        ("campaign", "* (album)", 1, 15, 1, 1, ["Latin"], 3),
        ("campaign", "harbour view # #", 1, 30, 11, 2, ["Latin"], 1),
        ("campaign", "вид гавани # #", 1, 12, 1, 1, ["Cyrillic"], 2),
        ("campaign", "第#号", 1, 10, 1, 0, ["Han"], 4),
        ("family", "* (*)", 1, 15, 1, 1, ["Latin"], 3),
        ("family", "* * # #", 2, 42, 12, 3, ["Cyrillic", "Latin"], 1),
        ("family", "*#*", 1, 10, 1, 0, ["Han"], 4),
    ]
