"""Card payments: expenses, amounts, fraud and travel prices."""
