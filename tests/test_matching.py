"""Test duplicate detection against brute-force pairwise comparison. People and ID documents here are synthetic."""

import random
import re
from collections import defaultdict
from itertools import combinations

from pyspark.sql import functions as F

from mostrador.matching import customers, jobs, products
from mostrador.plans import silver
from mostrador.star import get_current_star_schema
from tests.brute_force import find_connected_components, normalize_name, within_one_edit
from tests.helpers import (
    parametrize_job,
    make_extract,
    make_df,
    query_duckdb,
    make_raw_purchase,
    collect_sorted_rows,
    to_tuples,
)


def expected_name_clusters(line_counts: dict[str, int]) -> list[tuple]:
    names_by_digits = defaultdict(list)
    for name in line_counts:
        names_by_digits[re.sub("[^0-9]", "", normalize_name(name))].append(
            (name, normalize_name(name))
        )
    edges = [
        (left, right)
        for names in names_by_digits.values()
        for (left, left_normalized), (right, right_normalized) in combinations(names, 2)
        if within_one_edit(left_normalized, right_normalized)
    ]
    return sorted(
        (
            name,
            line_counts[name],
            min(members, key=lambda member: (-line_counts[member], member)),
            len(members),
        )
        for name, members in find_connected_components(line_counts, edges).items()
    )


@parametrize_job(jobs.product_name_clusters, "large", "awkward")
def test_name_clusters_match_pairwise_comparison(job, folder, result, folders):
    line_counts = query_duckdb(
        folders[folder],
        "SELECT producto, count(*) FROM lines GROUP BY ALL",
        lines="named_lines",
    )
    assert sorted(to_tuples(result)) == expected_name_clusters(dict(line_counts))


def test_detects_single_edit_at_any_position_and_name_length(spark):
    rng, names = random.Random(3), set()
    for length in (*range(1, 8), 31, 32, 33, 63, 64, 65, 66, 97, 1000):
        for pos in {0, 1, length // 2, 31, 32, 33, 64, length - 1} & set(range(length)):
            for replacement in ("", "x", "xy"):
                name = "".join(rng.choices("abcdefghijklmnopqrstuvw😀", k=length))
                names |= {name, name[:pos] + replacement + name[pos + 1 :]}
    clusters_df = products.name_clusters(
        make_df(spark, [(name,) for name in names], "producto string")
    )
    assert collect_sorted_rows(clusters_df) == expected_name_clusters(
        dict.fromkeys(names, 1)
    )


def test_linkage_matches_held_out_duplicates_but_not_distinct_people_with_same_name(
    spark,
):
    """Of 100 duplicate customers, 40 have a different document number. Another 60 distinct people share a name.

    A duplicate may have a truncated given name or a typo. Relatives who share a name prefix must not be linked.
    """
    rng = random.Random(5)

    def make_random_name() -> str:
        return "".join(rng.choices("bcdlmnrstaeiou", k=8))

    people = {
        customer_id: (make_random_name(), make_random_name(), rng.choice("ABCDEF"))
        for customer_id in range(2, 700)
    }
    people |= {
        customer_id: ("Ana", "Rojas", rng.choice("ABCDEF"))
        for customer_id in range(700, 760)
    }
    records = [
        (customer_id, customer_id, *person) for customer_id, person in people.items()
    ]
    for customer_id in range(2, 102):
        given_name, surname, region = people[customer_id]
        document_number = customer_id if customer_id < 62 else customer_id + 5000
        name_variant = rng.choice(
            [
                (given_name, surname.upper()),
                (given_name[:5], surname),
                (given_name, surname[:3] + surname[4:]),
            ]
        )
        records.append((customer_id + 1000, document_number, *name_variant, region))
    similar_names = ["Maria Elena", "Mariano", "Rodrigo", "Rodriga Paz"]
    records += [
        (3000 + index, 3000 + index, given_name, "Valderrama", "A")
        for index, given_name in enumerate(similar_names)
    ]
    records += [
        (3010, 3010, "Maria", "Quispe", "A"),
        (3011, 3011, "Mariano", "Quispe", "A"),
    ]
    purchases = [
        make_raw_purchase(
            cliente_code=f"{customer_id}-{document_number}",
            nombres=given_name,
            apellidos=surname,
            departamento=region,
        )
        for customer_id, document_number, given_name, surname, region in records
    ]
    purchases += [
        make_raw_purchase(cliente_code=code)
        for code in ("2001-0", "2002-0", "2003", None)
    ]

    linked_df = customers.link_records(
        silver.parse_purchases(make_extract(spark, purchases).purchases)
    )
    duplicate_to_master = {
        customer_id: master_id
        for customer_id, master_id in collect_sorted_rows(
            linked_df, "cliente_id", "master_id"
        )
        if customer_id != master_id
    }
    assert linked_df.count() == len(records) + 3
    assert duplicate_to_master == {
        customer_id + 1000: customer_id for customer_id in range(2, 102)
    }


def test_linkage_recall_with_masked_document_numbers(spark, folders):
    purchases_df = get_current_star_schema(spark, folders["large"]).typed_purchases
    masked_df = purchases_df.withColumn(
        "cliente_code", F.when(F.col("cliente_id") % 3 != 0, F.col("cliente_code"))
    )

    def get_masked_pairs(clusters_df) -> set[tuple[int, int]]:
        ids_by_master = defaultdict(list)
        for customer_id, master_id in collect_sorted_rows(
            clusters_df, "cliente_id", "master_id"
        ):
            ids_by_master[master_id].append(customer_id)
        return {
            (a, b)
            for ids in ids_by_master.values()
            for a, b in combinations(ids, 2)
            if a % 3 == 0 or b % 3 == 0
        }

    known_pairs = get_masked_pairs(customers.identity_clusters(purchases_df))
    assert len(
        known_pairs & get_masked_pairs(customers.link_records(masked_df))
    ) >= 0.8 * len(known_pairs)


def test_linkage_false_positive_rate_on_synthetic_customers_with_real_names(
    spark, folders
):
    """Measure false positives on synthetic customers, since a real match without a shared document may be correct."""
    star = get_current_star_schema(spark, folders["large"])
    rng = random.Random(7)
    synthetic_ids = range(10**12, 10**12 + 1000)
    fields = ("nombres", "apellidos", "departamento")
    real_customers = collect_sorted_rows(
        star.typed_purchases.groupBy("cliente_id")
        .agg(*map(F.min, fields))
        .drop("cliente_id")
    )
    synthetic_purchases = [
        make_raw_purchase(
            cliente_code=f"{customer_id}",
            **{
                field: rng.choice(real_customers)[index]
                for index, field in enumerate(fields)
            },
        )
        for customer_id in synthetic_ids
    ]
    purchases_df = silver.parse_purchases(
        star.raw.purchases.union(make_extract(spark, synthetic_purchases).purchases)
    )
    false_positives_df = customers.link_records(purchases_df).filter(
        f"cliente_id >= {synthetic_ids[0]} AND cluster_size > 1"
    )
    assert false_positives_df.count() <= 0.01 * len(synthetic_ids)
