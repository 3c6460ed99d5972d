"""Reports on payments and recurring revenue."""
