-- Leads that differ between the list as of 2026-07-01 and the current one.
WITH f AS (SELECT * FROM establishments WHERE dateDernierTraitementEtablissement < TIMESTAMPTZ '2026-07-01 00:00:00+00'),
m AS (WITH establishments AS (SELECT * FROM f) SELECT * FROM ({{merge_stock_update}})),
o AS (WITH establishments AS (SELECT * FROM m) SELECT * FROM ({{build_leads}})),
n AS ({{stream_current_leads}}),
d AS (SELECT coalesce(n.siret, o.siret) AS siret,
       CASE WHEN o.siret IS NULL THEN 'new' WHEN n.siret IS NULL THEN 'lost' ELSE 'changed' END AS change,
       list_filter([
           CASE WHEN n.company_name IS DISTINCT FROM o.company_name THEN 'company_name' END,
           CASE WHEN n.activitePrincipaleEtablissement IS DISTINCT FROM o.activitePrincipaleEtablissement THEN 'activitePrincipaleEtablissement' END,
           CASE WHEN n.trancheEffectifsEtablissement IS DISTINCT FROM o.trancheEffectifsEtablissement THEN 'trancheEffectifsEtablissement' END,
           CASE WHEN n.categorieEntreprise IS DISTINCT FROM o.categorieEntreprise THEN 'categorieEntreprise' END,
           CASE WHEN n.address IS DISTINCT FROM o.address THEN 'address' END,
           CASE WHEN n.libelleCommuneEtablissement IS DISTINCT FROM o.libelleCommuneEtablissement THEN 'libelleCommuneEtablissement' END,
           CASE WHEN n.codePostalEtablissement IS DISTINCT FROM o.codePostalEtablissement THEN 'codePostalEtablissement' END,
           CASE WHEN n.dateCreationUniteLegale IS DISTINCT FROM o.dateCreationUniteLegale THEN 'dateCreationUniteLegale' END,
           CASE WHEN n.coordonneeLambertAbscisseEtablissement IS DISTINCT FROM o.coordonneeLambertAbscisseEtablissement THEN 'coordonneeLambertAbscisseEtablissement' END,
           CASE WHEN n.coordonneeLambertOrdonneeEtablissement IS DISTINCT FROM o.coordonneeLambertOrdonneeEtablissement THEN 'coordonneeLambertOrdonneeEtablissement' END], lambda x: x IS NOT NULL) AS fields,
       CASE WHEN n.siret IS NULL THEN o.company_name ELSE n.company_name END AS company_name,
       CASE WHEN n.siret IS NULL THEN o.activitePrincipaleEtablissement ELSE n.activitePrincipaleEtablissement END AS activitePrincipaleEtablissement,
       CASE WHEN n.siret IS NULL THEN o.trancheEffectifsEtablissement ELSE n.trancheEffectifsEtablissement END AS trancheEffectifsEtablissement,
       CASE WHEN n.siret IS NULL THEN o.categorieEntreprise ELSE n.categorieEntreprise END AS categorieEntreprise,
       CASE WHEN n.siret IS NULL THEN o.address ELSE n.address END AS address,
       CASE WHEN n.siret IS NULL THEN o.libelleCommuneEtablissement ELSE n.libelleCommuneEtablissement END AS libelleCommuneEtablissement,
       CASE WHEN n.siret IS NULL THEN o.codePostalEtablissement ELSE n.codePostalEtablissement END AS codePostalEtablissement,
       CASE WHEN n.siret IS NULL THEN o.dateCreationUniteLegale ELSE n.dateCreationUniteLegale END AS dateCreationUniteLegale,
       CASE WHEN n.siret IS NULL THEN o.coordonneeLambertAbscisseEtablissement ELSE n.coordonneeLambertAbscisseEtablissement END AS coordonneeLambertAbscisseEtablissement,
       CASE WHEN n.siret IS NULL THEN o.coordonneeLambertOrdonneeEtablissement ELSE n.coordonneeLambertOrdonneeEtablissement END AS coordonneeLambertOrdonneeEtablissement
      FROM n FULL JOIN o ON n.siret = o.siret)
SELECT siret, change, CASE WHEN change = 'changed' THEN fields END AS changed_fields, company_name, activitePrincipaleEtablissement, trancheEffectifsEtablissement, categorieEntreprise, address, libelleCommuneEtablissement, codePostalEtablissement, dateCreationUniteLegale, coordonneeLambertAbscisseEtablissement, coordonneeLambertOrdonneeEtablissement
FROM d WHERE change <> 'changed' OR len(fields) > 0
