"""A small receipt file with its expected rows, worked out by hand.

The store ids, names and amounts are made up for the tests.
"""

GOLDEN_XML = """<?xml version="1.0" encoding="UTF-8"?>
<POSLog xmlns="http://www.nrf-arts.org/IXRetail/namespace/" xmlns:acs="http://www.ncr.com/rsd/acs/tlog/markup/poslog/2.1">
  <Transaction>
    <RetailStoreID>10107</RetailStoreID><WorkstationID>2</WorkstationID><SequenceNumber>41</SequenceNumber>
    <BusinessDayDate>2021-03-04</BusinessDayDate><OperatorID OperatorName="Kim">0042</OperatorID><CurrencyCode>EUR</CurrencyCode>
    <RetailTransaction Version="2.1">
      <ReceiptDateTime>2021-03-04T09:15:00</ReceiptDateTime><TransactionCount>1</TransactionCount><acs:ItemCount>3</acs:ItemCount>
      <LineItem EntryMethod="Scanned"><Sale ItemType="Stock"><ItemID>A1</ItemID><Description>Tea &amp; honey</Description><RegularSalesUnitPrice>2.50</RegularSalesUnitPrice><DiscountAmount>0.50</DiscountAmount><Quantity>2</Quantity></Sale></LineItem>
      <LineItem><Sale ItemType="Stock"><ItemID>B2</ItemID><RegularSalesUnitPrice>1.75</RegularSalesUnitPrice><Quantity>1</Quantity></Sale></LineItem>
      <LineItem EntryMethod="Keyed"><Return ItemType="Deposit"><ItemID>C3</ItemID><RegularSalesUnitPrice>0.25</RegularSalesUnitPrice><Quantity>1</Quantity></Return></LineItem>
      <LineItem><Tender TypeCode="Sale" TenderType="Cash"><Amount>5.00</Amount></Tender></LineItem>
      <LineItem><Tender TenderType="Voucher"><Amount>1.00</Amount></Tender></LineItem>
      <Total TotalType="TransactionTaxAmount">0.39</Total><Total TotalType="TransactionGrandAmount">6.00</Total>
    </RetailTransaction>
  </Transaction>
  <Transaction><RetailStoreID>20201</RetailStoreID><SequenceNumber>41</SequenceNumber></Transaction>
  <Transaction><RetailStoreID>10107</RetailStoreID><SequenceNumber>42</SequenceNumber><RetailTransaction><TransactionCount>9</TransactionCount></RetailTransaction></Transaction>
</POSLog>
"""

# Expected staging rows under the original rules:
# (header_id, mandant, bon_id, tx_linenum, transaction_count, grand_total, lineitem_linenum,
#  lineitem_satzart, item_type, item_id, tender_type_code, tender_amount)
GOLDEN_COMPAT = [
    (1, "101", "41", "3", "1", "6.00", "8", "Sale", "Stock", "A1", None, None),
    (2, "101", "41", "3", "1", "6.00", "9", "None", "Stock", "B2", None, None),
    (3, "101", "41", "3", "1", "6.00", "10", "Sale", "Deposit", None, None, None),
    (4, "101", "41", "3", "1", "6.00", "11", "None", None, None, "Sale", "5.00"),
    (5, "101", "41", "3", "1", "6.00", "12", "None", None, None, None, "1.00"),
    (6, "202", "41", "16", None, None, None, None, None, None, None, None),
    (7, "101", "42", "17", None, None, None, None, None, None, None, None),
]
GOLDEN_COLUMNS = ["header_id", "mandant", "bon_id", "tx_linenum", "transaction_count", "grand_total",
                  "lineitem_linenum", "lineitem_satzart", "item_type", "item_id", "tender_type_code",
                  "tender_amount"]
