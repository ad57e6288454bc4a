"""Models for demand forecasting, seasonal clustering, price imputation and discontinuation risk."""
