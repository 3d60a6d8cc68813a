"""Relationships between current rows: account hierarchy, contact networks and duplicate contacts."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallylake.functions.spelling import tokenize_normalized, hash_deletion_variants
from tallylake.operators.graphs import (
    NODE_KEY,
    connected_components,
    aggregate_hierarchy,
)
from tallylake.operators.history_views import get_current_rows, filter_with_entity_id
from tallylake.operators.hot_keys import skew_join
from tallylake.sources.scratch import materialize

# Legal suffixes and connecting words, which appear inconsistently in company names.
COMPANY_NAME_STOP_WORDS = "AG AND CO CORP GMBH INC LLC LTD PARTNERS PLC SA SARL".split()


def _materialize_nodes(history: DataFrame, resource: str, *fields: str) -> DataFrame:
    rows = get_current_rows(filter_with_entity_id(history), resource, *fields)
    return materialize(rows.selectExpr("tenant_id", "entity_id AS id", *fields))


def account_group_tree(history: DataFrame) -> DataFrame:
    """Return each account group's root, depth, and subtree counts of groups and accounts."""
    groups = _materialize_nodes(history, "account_groups", "parent_id")
    parents = groups.selectExpr("tenant_id", "id AS parent_id", "id AS parent")
    account_counts = (
        get_current_rows(history, "accounts", "account_group_id")
        .groupBy("tenant_id", F.col("account_group_id").alias("id"))
        .agg(F.count("*").alias("weight"))
    )
    nodes = skew_join(groups, parents, ("tenant_id", "parent_id"), "left")
    return aggregate_hierarchy(
        nodes.join(account_counts, list(NODE_KEY), "left").fillna(0, ["weight"])
    ).selectExpr(
        "tenant_id",
        "id AS group_id",
        "root AS root_id",
        "int(depth) AS depth",
        "size AS subtree_groups",
        "weight AS subtree_accounts",
    )


def contact_networks(history: DataFrame) -> DataFrame:
    """Assign each current contact to its connected component in the contact relation graph."""
    contacts = _materialize_nodes(history, "contacts")
    relations = get_current_rows(
        history, "contact_relation", "contact_id", "contact_sub_id"
    )
    edges = relations.selectExpr("tenant_id", "contact_id AS a", "contact_sub_id AS b")
    for endpoint in ("a", "b"):
        valid_ids = contacts.withColumnRenamed("id", endpoint)
        edges = skew_join(edges, valid_ids, ("tenant_id", endpoint), "left_semi")
    return connected_components(contacts, edges).selectExpr(
        "tenant_id",
        "id AS contact_id",
        "component AS network_id",
        "component_size AS network_size",
    )


def _build_match_keys(contacts: DataFrame) -> DataFrame:
    """Build the keys for each rule in ``match_contacts``; contacts that share a key match."""

    def normalize_text(text: Column, stop_words: Sequence[str] = ()) -> Column:
        all_tokens = tokenize_normalized(text)
        filtered_tokens = F.filter(all_tokens, lambda token: ~token.isin(*stop_words))
        candidates = (
            F.array_join(F.sort_array(tokens), " ")
            for tokens in (filtered_tokens, all_tokens)
        )
        return F.coalesce(*(F.nullif(candidate, F.lit("")) for candidate in candidates))

    email = F.lower(F.trim("mail"))
    normalized = contacts.select(
        *NODE_KEY,
        normalize_text(
            F.concat_ws(" ", "name_1", "name_2"), COMPANY_NAME_STOP_WORDS
        ).alias("name"),
        normalize_text(F.col("name_1"), COMPANY_NAME_STOP_WORDS).alias("first_line"),
        F.when(email.rlike(r"\A[^@\s]+@[^@\s]+\z"), email).alias("mail"),
        normalize_text(F.col("address_street")).alias("street"),
        F.coalesce(
            normalize_text(F.col("address_postcode")),
            normalize_text(F.col("address_city")),
        ).alias("town"),
    )
    normalized = materialize(normalized).withColumn(
        "address", F.expr("street || ', ' || town")
    )

    def build_fuzzy_keys(
        rule: str, fuzzy_expr: str, exact_expr: str, min_word_length: int = 4
    ) -> DataFrame:
        """Build keys that allow one typo in ``fuzzy_expr`` and require an equal ``exact_expr``."""
        variants = hash_deletion_variants(F.split("text", " "), min_word_length)
        return (
            normalized.selectExpr(
                *NODE_KEY, f"{fuzzy_expr} AS text", f"{exact_expr} AS detail"
            )
            .filter("text IS NOT NULL AND detail IS NOT NULL")
            .withColumn("variant", F.explode(variants))
            .select(
                *NODE_KEY,
                F.lit(rule).alias("rule"),
                F.xxhash64("variant", "detail").alias("key"),
            )
        )

    name_variants = "explode(array_distinct(array(name, first_line)))"
    fuzzy_keys = [
        build_fuzzy_keys("name and mail", name_variants, "mail"),
        build_fuzzy_keys("name and address", name_variants, "address"),
        # Short words in street names, such as East and West, are indistinguishable from typos.
        build_fuzzy_keys(
            "name and address", "street", "name || ', ' || town", min_word_length=6
        ),
    ]
    email_and_address_keys = normalized.filter(
        "mail IS NOT NULL AND address IS NOT NULL"
    ).selectExpr(
        *NODE_KEY, "'mail and address' AS rule", "xxhash64(mail, address) AS key"
    )
    unambiguous_names = (
        normalized.filter("name IS NOT NULL")
        .groupBy("tenant_id", "name")
        .agg(
            F.expr("min(mail) <=> max(mail) AND min(address) <=> max(address)").alias(
                "agree"
            )
        )
        .filter("agree")
    )
    name_keys = skew_join(
        normalized, unambiguous_names, ("tenant_id", "name"), "left_semi"
    ).selectExpr(*NODE_KEY, "'name alone' AS rule", "xxhash64(name) AS key")
    return reduce(
        DataFrame.unionByName, [*fuzzy_keys, email_and_address_keys, name_keys]
    )


def match_contacts(history: DataFrame) -> DataFrame:
    """Cluster each tenant's current contacts into groups of likely duplicates.

    Two contacts match if any of these rules applies:

    - Their names differ by at most one typo and they share an email or postal address.
    - They have the same name and town, and their streets differ by at most one typo.
    - They share both email and postal address.
    - They have the same name, and no contacts with that name have conflicting emails or addresses.

    Matching ignores case, accents, punctuation, word order, legal suffixes and how a name is split
    across its two lines. Matches are transitive, and ``match_id`` is the minimum id in each cluster.
    Unmatched contacts form singleton clusters, so every contact id maps to a resolved entity.

    Every rule is an equality check on a derived key. Each contact is linked to just one
    representative per key, so the cost stays linear even for heavily skewed keys.
    """
    fields = ("name_1", "mail", "address_street", "address_postcode", "address_city")
    contacts = _materialize_nodes(history, "contacts", "name_2", *fields)
    match_keys = materialize(_build_match_keys(contacts))
    join_key = ("tenant_id", "rule", "key")
    id_ranges = match_keys.groupBy(*join_key).agg(
        F.min("id").alias("first"), F.max("id").alias("last")
    )
    matches = materialize(
        skew_join(match_keys, id_ranges.filter("first != last"), join_key)
    )
    rules = F.array_join(F.sort_array(F.collect_set("rule")), "; ").alias("matched_on")
    nodes = contacts.join(matches.groupBy(*NODE_KEY).agg(rules), list(NODE_KEY), "left")
    clusters = connected_components(
        nodes, matches.selectExpr("tenant_id", "id AS a", "first AS b")
    )
    return clusters.selectExpr(
        "tenant_id",
        "id AS contact_id",
        "component AS match_id",
        "component_size AS match_size",
        "matched_on",
        *fields,
    )
