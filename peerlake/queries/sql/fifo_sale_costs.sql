{{costed_sales}}
