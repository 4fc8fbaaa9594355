"""Tests for customer identity resolution. All customer data, including typos, is synthetic."""

import random
from datetime import date, timedelta
from string import ascii_lowercase

from orderloom.identity.linkage import customer_probabilistic_linkage
from orderloom.identity.near_duplicates import near_duplicates
from orderloom.schema import CUSTOMER
from orderloom.sources.warehouse import read_entity
from orderloom.specs import load_sql
from tests.support import (
    assert_matches_sql,
    assert_plan_scales,
    customer,
    connect_duckdb,
)


def generate_unrelated_customers(count):
    rng = random.Random(1)

    def random_word():
        return "".join(rng.choices(ascii_lowercase, k=6))

    return [
        customer(
            customer_id,
            name=f"{random_word()} {random_word()}",
            birthday=date(1960, 1, 1) + timedelta(rng.randrange(10_000)),
        )
        for customer_id in range(count)
    ]


def test_near_duplicates_finds_all_pairs_across_tiles(spark, tables):
    rng = random.Random(1)
    names = ("".join(rng.choices("aAб🎁 ", k=rng.randrange(5))) for _ in range(150))
    folder = tables(d_customer=[customer(i, name=name) for i, name in enumerate(names)])
    pairs_df = near_duplicates(read_entity(spark, folder, CUSTOMER), tile_size=2)
    assert_matches_sql(
        pairs_df, connect_duckdb(folder), load_sql("customer_near_duplicates")
    )


def test_linkage_matches_changed_records_but_not_household_members(spark, tables):
    customers = generate_unrelated_customers(400)
    customers[0]["customer_name"] = "Zhanna Li"
    new_address = {"customer_address": "9 Far Road"}
    changes = [
        {"customer_name": "ЖАННА  ЛИ", "customer_email": "new0@example.com"},
        {"customer_email": "new1@example.com"},
        new_address,
        {
            "customer_name": customers[3]["customer_name"][1:],
            "customer_birthday": date(1900, 1, 1),
        },
        {
            "customer_name": customers[4]["customer_name"] + "x",
            "customer_email": None,
            **new_address,
        },
        *[{}] * 100,
    ]
    accounts = [record | change for record, change in zip(customers, changes)]
    relative = customers[200] | {
        "customer_name": "Other Name",
        "customer_birthday": date(2001, 1, 1),
    }
    folder = tables(d_customer=customers, ext_customers=[*accounts, relative])

    links = customer_probabilistic_linkage(spark, folder).collect()
    probabilities = {link[:4]: link.match_probability for link in links}
    assert ("dwh", 200, "ext", 200) not in probabilities
    matches = {pair for pair, probability in probabilities.items() if probability > 0.5}
    assert matches == {("dwh", i, "ext", i) for i in range(len(accounts))}


def test_linkage_distinguishes_name_typos_from_household_members(spark, tables):
    customers = generate_unrelated_customers(600)
    relatives, accounts = customers[300:], []
    for record, relative in zip(customers, relatives):
        first_name, surname = record["customer_name"].split()
        relative["customer_name"] = f"{relative['customer_name'].split()[0]} {surname}"
        relative.update(
            {name: record[name] for name in ("customer_email", "customer_address")}
        )
        typo = f"{first_name[:2]}{first_name[3:]} {surname}"
        accounts.append(
            record | {"customer_name": typo, "customer_birthday": date(1900, 1, 1)}
        )

    links_df = customer_probabilistic_linkage(
        spark, tables(d_customer=customers, ext_customers=accounts)
    )
    matches = {
        link[:4] for link in links_df.filter("match_probability > 0.5").collect()
    }
    assert matches == {("dwh", i, "ext", i) for i in range(300)}


def test_linkage_avoids_pair_explosion_from_shared_email_and_duplicates(spark, tables):
    office = {"customer_email": "desk@example.com", "customer_address": "1 Office Park"}
    customers = [
        record | office | {"customer_birthday": None}
        for record in generate_unrelated_customers(3000)
    ]
    duplicates = [customers[7] | {"customer_id": i} for i in range(5000, 6000)]
    reversed_name = " ".join(reversed(customers[9]["customer_name"].split()))
    names = {8: customers[8]["customer_name"] + "s", 9: reversed_name}
    accounts = [customers[i] | {"customer_name": name} for i, name in names.items()]

    folder = tables(d_customer=[*customers, *duplicates], ext_customers=accounts)
    pairs = {
        link[:4] for link in customer_probabilistic_linkage(spark, folder).collect()
    }
    duplicate_pairs = {("dwh", 7, "dwh", i) for i in range(5000, 6000)}
    assert pairs == duplicate_pairs | {("dwh", i, "ext", i) for i in names}


def test_linkage_finds_exact_matches(spark, folder, inner_plans):
    result_df = customer_probabilistic_linkage(spark, folder)
    assert_plan_scales(result_df)
    links = result_df.collect()
    assert len({link[:4] for link in links}) == len(links)
    assert all(
        link[:2] < link[2:4] and 0 <= link.match_probability <= 1 for link in links
    )

    exact_matches = connect_duckdb(folder).sql("""
        SELECT DISTINCT 'ext', ext_customers.customer_id
        FROM ext_customers
        JOIN d_customer USING (customer_name, customer_address, customer_birthday, customer_email)
        WHERE customer_email LIKE '%@%' AND customer_name != ''
    """)
    assert {account for link in links for account in (link[:2], link[2:4])} >= set(
        exact_matches.fetchall()
    )
