"""Compile user-defined band math formulas to Spark columns."""

from __future__ import annotations

import ast
import operator
from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from landloom.functions.spectral import DIVISOR_EPSILON

_OPERATORS = {
    ast.Add: operator.add,
    ast.Sub: operator.sub,
    ast.Mult: operator.mul,
    ast.Div: lambda dividend, divisor: dividend
    / F.when(F.abs(divisor) > DIVISOR_EPSILON, divisor),
    ast.USub: operator.neg,
    ast.UAdd: lambda operand: operand,
}


def compile_formula(formula: str, bindings: Mapping[str, str]) -> Column:
    """Compile a formula of numbers, variables, ``+ - * /`` and parentheses, binding each variable to a column.

    The result is null where an input is null or a divisor is near zero. Any other syntax is rejected, so user input
    never reaches Spark as SQL.
    """

    def compile_node(node: ast.expr) -> Column:
        match node:
            case ast.Constant(value) if type(value) in (int, float):
                return F.lit(float(value))
            case ast.Name(variable) if variable in bindings:
                return F.col(bindings[variable])
            case ast.Name(variable):
                raise ValueError(
                    f"Variable {variable!r} of formula {formula!r} is not bound to a band"
                )
            case ast.UnaryOp(op, operand) if type(op) in _OPERATORS:
                return _OPERATORS[type(op)](compile_node(operand))
            case ast.BinOp(left, op, right) if type(op) in _OPERATORS:
                return _OPERATORS[type(op)](compile_node(left), compile_node(right))
        raise ValueError(
            f"Formula {formula!r} may hold only numbers, variables, + - * / and brackets"
        )

    try:
        return compile_node(ast.parse(" ".join(formula.split()), mode="eval").body)
    except SyntaxError as error:
        raise ValueError(
            f"Formula {formula!r} is not an arithmetic expression"
        ) from error
