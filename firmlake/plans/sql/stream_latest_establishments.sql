-- The current establishment table after streaming the whole extract.
{{merge_stock_update}}
