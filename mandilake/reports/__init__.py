"""Business reports over the entity tables: KPIs, dashboards, rankings and watch lists."""
