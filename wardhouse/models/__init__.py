"""Statistical and predictive models fitted on the fact table."""
