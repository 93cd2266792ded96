"""Test helpers for synthetic documents, reference connected components and plan inspection."""

import re

from tests.support import table


def documents(spark, texts):
    return table(spark, "doc_id long, text string", list(enumerate(texts)))


def generate_random_words(rng, count):
    letters = "abcdefghijklmnop"
    return ["".join(rng.choices(letters, k=rng.randint(4, 8))) for _ in range(count)]


def smallest_reachable(nodes, edges):
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def get_physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def is_jvm_only(df):
    return not re.search("Python|Pandas|Arrow", get_physical_plan(df))
