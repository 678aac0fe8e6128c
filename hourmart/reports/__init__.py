"""Reports on revenue, clients, budgets, approvals and the workforce."""
