"""DDL schemas of the streaming source tables."""

NODES = """
    id bigint, display_name string, node_type string, jurisdiction string, country_codes string,
    status string, company_type string, incorporation_date date, struck_off_date date,
    share_capital double, dataset string, note string, updated_at timestamp_ntz
"""

EDGES = """
    id bigint, source_id bigint, target_id bigint, edge_type string, link string, start_date date,
    end_date date, share_pct double, dataset string, recorded_at timestamp_ntz
"""

NODE_REQUESTS = """
    request_id bigint, requested_at timestamp_ntz, endpoint string, node_ref string,
    direction string, max_depth int
"""
