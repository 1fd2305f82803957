"""SQL rewriting to support pattern matching on the registry's collated strings.

Spark rejects LIKE and regular expressions on accent-insensitive collations. This module locates
their operands with Spark's SQL parser and wraps each one in an expression that Spark supports.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

from py4j.java_gateway import JavaObject
from pyspark.errors import AnalysisException
from pyspark.sql import SparkSession

from packhouse.functions.text import fold_text_sql

_CATALYST = "org.apache.spark.sql.catalyst.parser"
_ANTLR = "org.antlr.v4.runtime"

_LIKE_FUNCTIONS = {"like", "ilike"}
# Regex operators and functions, mapped to their number of leading string arguments.
_REGEX_FUNCTIONS = {
    **dict.fromkeys(
        ["rlike", "regexp", "regexp_like", "regexp_count", "regexp_instr"], 2
    ),
    **dict.fromkeys(
        ["regexp_extract", "regexp_extract_all", "regexp_substr", "split"], 2
    ),
    "regexp_replace": 3,
}


def rewrite_pattern_matching(spark: SparkSession, query: str) -> str:
    """Rewrite ``query`` so LIKE ignores case and accents, and regular expressions ignore case.

    Raises an error unless the input is exactly one query. Commands such as DROP are rejected.
    """
    insertions = []
    for operand, wrap in _find_pattern_operands(spark, _parse_query(spark, query)):
        prefix, suffix = wrap("\0").split("\0")
        start = operand.getStart().getStartIndex()
        end = operand.getStop().getStopIndex() + 1
        insertions += [(start, f" {prefix}"), (end, f"{suffix} ")]
    for offset, text in sorted(insertions, reverse=True):
        query = query[:offset] + text + query[offset:]
    return query


def _parse_query(spark: SparkSession, query: str) -> JavaObject:
    char_stream = _get_java_class(spark, f"{_ANTLR}.CharStreams").fromString(query)
    upper_case_stream = _get_java_class(spark, f"{_CATALYST}.UpperCaseCharStream")(
        char_stream
    )
    lexer = _get_java_class(spark, f"{_CATALYST}.SqlBaseLexer")(upper_case_stream)
    tokens = _get_java_class(spark, f"{_ANTLR}.CommonTokenStream")(lexer)
    parser = _get_java_class(spark, f"{_CATALYST}.SqlBaseParser")(tokens)
    parser.removeErrorListeners()
    statement = parser.singleStatement().statement()
    if not parser.getNumberOfSyntaxErrors() and _is_node_type(
        statement, "StatementDefault"
    ):
        return statement
    # For invalid syntax, let Spark raise its own, more detailed parse error.
    spark._jsparkSession.sessionState().sqlParser().parsePlan(query)
    raise AnalysisException(f"not a single query: {query}")


def _find_pattern_operands(
    spark: SparkSession, tree: JavaObject
) -> Iterator[tuple[JavaObject, Callable[[str], str]]]:
    tree_utils = _get_java_class(spark, f"{_ANTLR}.tree.Trees")
    parser_class = _get_java_class(spark, f"{_CATALYST}.SqlBaseParser")
    for predicate in tree_utils.findAllRuleNodes(tree, parser_class.RULE_predicate):
        if predicate.LIKE() or predicate.ILIKE() or predicate.RLIKE():
            left_operand = predicate.getParent().valueExpression()
            for operand in (
                left_operand,
                *predicate.valueExpression(),
                *predicate.expression(),
            ):
                yield operand, (
                    _collate_case_insensitive if predicate.RLIKE() else _fold_operand
                )
    for function in tree_utils.findAllRuleNodes(tree, parser_class.RULE_functionName):
        name = function.getText().strip("`").lower()
        call = function.getParent()
        if name in (*_LIKE_FUNCTIONS, *_REGEX_FUNCTIONS) and _is_node_type(
            call, "FunctionCall"
        ):
            for operand in list(call.functionArgument())[
                : _REGEX_FUNCTIONS.get(name, 2)
            ]:
                yield operand, (
                    _fold_operand
                    if name in _LIKE_FUNCTIONS
                    else _collate_case_insensitive
                )


def _fold_operand(operand: str) -> str:
    return fold_text_sql(f"collate(string({operand}), 'UTF8_BINARY')")


def _collate_case_insensitive(operand: str) -> str:
    return f"collate(string({operand}), 'UTF8_LCASE')"


def _is_node_type(node: JavaObject | None, node_type: str) -> bool:
    return node is not None and node.getClass().getSimpleName() == f"{node_type}Context"


def _get_java_class(spark: SparkSession, class_name: str) -> JavaObject:
    return getattr(spark._jvm, class_name)
