"""Least squares in 200-digit arithmetic, for design matrices too ill-conditioned for doubles."""

from __future__ import annotations

from decimal import Context, Decimal, localcontext

import numpy as np
import pandas as pd

from tests.support.brute_force import ReferenceModel, Spec


class ExactFit(ReferenceModel):
    """A reference model solved by Gauss-Jordan elimination. Features must not be collinear."""

    def __init__(
        self, df: pd.DataFrame, spec: Spec, target: str = "sale_price"
    ) -> None:
        super().__init__(df, spec, target)
        matrix = np.column_stack([np.ones(len(df)), self.design(df), df[target]])
        with localcontext(Context(prec=200)):
            decimal_matrix = np.frompyfunc(Decimal, 1, 1)(matrix)
            normal_equations = decimal_matrix[:, :-1].T @ decimal_matrix
            for i in range(len(normal_equations)):
                pivot_row = normal_equations[i] / normal_equations[i, i]
                normal_equations -= np.outer(normal_equations[:, i], pivot_row)
                normal_equations[i] = pivot_row
        solution = normal_equations[:, -1].astype(float)
        self.intercept = float(solution[0])
        self.slopes = solution[1:]
