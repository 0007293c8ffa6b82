"""Business reports on sales, stores, departments, trading conditions, orders and products."""
