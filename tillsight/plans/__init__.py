"""Composed jobs: the sales report and its variants, monthly and daily
history, and the data-quality and operational reports around it."""
