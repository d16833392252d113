import random
from collections import defaultdict

import pytest

from tallyworks.catalog import get_equivalent_sql
from tallyworks.llm.jobs import documents_without_boilerplate
from tallyworks.llm.line_dedup import remove_boilerplate, find_boilerplate_lines
from tests.helpers import assert_matches_sql, assert_same_rows, values
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    has_clashing_columns,
    with_conflicting_columns,
)

WHITESPACE = " \t\v\f\r"


def find_common_lines(rows: list[dict], min_sites: int) -> set[str]:
    sites_by_line = defaultdict(set)
    for row in rows:
        for line in (row["text"] or "").split("\n"):
            sites_by_line[line.strip(WHITESPACE)].add(row["source"])
    return {
        line
        for line, sites in sites_by_line.items()
        if line and len(sites - {None}) >= min_sites
    }


def is_mostly_common_lines(text: str, common_lines: set[str]) -> bool:
    return 2 * sum(
        len(line.encode())
        for line in text.split("\n")
        if line.strip(WHITESPACE) in common_lines
    ) > len(text.encode())


def reference_line_dedup(
    rows: list[dict], min_sites: int, spare_copies: bool
) -> list[tuple]:
    common_lines = find_common_lines(rows, min_sites)
    if spare_copies:
        common_lines = find_common_lines(
            [
                row
                for row in rows
                if not is_mostly_common_lines(row["text"] or "", common_lines)
            ],
            min_sites,
        )
    results = []
    for row in rows:
        lines = (row["text"] or "").split("\n")
        retained_lines = [
            line for line in lines if line.strip(WHITESPACE) not in common_lines
        ]
        results.append(
            (
                row["doc_id"],
                row["text"] and "\n".join(retained_lines),
                len(lines) - len(retained_lines),
            )
        )
    return results


@pytest.mark.usefixtures("as_if_huge")
@pytest.mark.parametrize("spare_copies", [False, True])
def test_boilerplate_removal_matches_exact_count_reference(spark, spare_copies):
    rng = random.Random(0)
    rows = [
        {
            "source": f"site{rng.randrange(6)}",
            "text": "\n".join(f"line {rng.randrange(90)}" for _ in range(6)),
        }
        for _ in range(50)
    ]
    rows += [
        {
            "source": f"site{n}",
            "text": f"  Accept cookies\r\n\nstory {n}\nAccept cookies",
        }
        for n in range(3)
    ]
    rows += [
        {"source": source, "text": text}
        for source in (None, "site0", "site1")
        for text in EDGE_CASE_TEXTS
    ]
    rows += [{"source": "site0", "text": "own footer"}] * 30 + [
        {"source": None, "text": "Accept cookies"}
    ]
    rows += [
        {
            "source": "site0",
            "text": "\n".join(f"Accept cookies\nlong {n}" for n in range(20_000)),
        }
    ]
    rows = [{"doc_id": doc_id, **row} for doc_id, row in enumerate(rows)]
    rows += [rows[50], {**rows[51], "doc_id": 50}, {**rows[52], "doc_id": None}]

    docs_df = with_conflicting_columns(documents(spark, rows))
    cleaned_df = remove_boilerplate(
        docs_df, min_sites=3, count_as="removed", spare_copies=spare_copies
    )
    actual = cleaned_df.collect()
    assert cleaned_df.columns == [*docs_df.columns, "removed"] and all(
        map(has_clashing_columns, actual)
    )
    assert_same_rows(
        [(row.doc_id, row.text, row.removed) for row in actual],
        reference_line_dedup(rows, 3, spare_copies),
    )


def test_spare_copies_preserves_duplicate_articles_and_removes_footers(spark):
    article = "The first paragraph of a story.\nIts second paragraph."
    footer = "Accept cookies"
    bodies = [article] * 3 + [
        f"A story that only site {index} tells." for index in range(3)
    ]
    rows = [
        {"source": f"site{index % 3}", "text": f"{body}\n{footer}"}
        for index, body in enumerate(bodies)
    ]
    cleaned_df = remove_boilerplate(
        documents(spark, [*rows, footer]), min_sites=3, spare_copies=True
    )
    assert values(cleaned_df, "doc_id", "text") == list(enumerate([*bodies, ""]))


def test_exact_counts_correct_low_precision_sketch_near_threshold(spark):
    # Line n appears on n sites, and a 16-register sketch has an average relative error of about 25%.
    occurrences_df = spark.range(150, 250).selectExpr(
        "id AS line", "explode(sequence(id * 1000, id * 1001 - 1)) AS site"
    )
    assert values(
        find_boilerplate_lines(occurrences_df, min_sites=200, sketch_bits=4), "line"
    ) == list(range(200, 250))


def test_job_matches_equivalent_sql(spark, data_root):
    data_dir = str(data_root / "sf0.01")
    job = documents_without_boilerplate
    assert_matches_sql(job(spark, data_dir), get_equivalent_sql(job), data_dir)
