"""Jobs that train models on the snapshot. Predictive models hold out rows for evaluation."""
