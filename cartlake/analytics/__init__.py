"""Reports on orders, revenue, products, buyers and logistics, built on the silver tables."""
