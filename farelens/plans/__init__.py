"""The six pipeline stages from raw trips to a deployable model, and the runner that orchestrates them."""
