"""Load pipelines, business reports and analytics over the retail star schema."""
