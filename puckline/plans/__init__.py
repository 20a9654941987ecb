"""Analytics plans: pure DataFrame transforms composing the operators."""
